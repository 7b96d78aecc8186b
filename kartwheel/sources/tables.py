"""Scan stored shop tables and request logs with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kartwheel import schemas


def table_path(tables_dir: str, name: str) -> str:
    """Location of a table below a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


CATALOG_PREFIX = "catalog:"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one shop table or request log with its declared schema.

    ``tables_dir`` is a folder of Parquet tables, or ``catalog:<database>``
    for tables saved in the session catalog (for example bucketed by
    :func:`save_bucketed_shop`, whose layout later joins reuse). Parquet keeps
    the scan vectorised, and filters and projections written later are
    pushed into it by Catalyst.
    """
    if tables_dir.startswith(CATALOG_PREFIX):
        table = spark.table(f"{tables_dir[len(CATALOG_PREFIX):]}.{name}")
        return table.select(*[table[f.name].cast(f.dataType).alias(f.name)
                              for f in schemas.TABLES[name].fields])
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))


def read_log(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a request log with redelivered copies removed.

    Rows that share ``seq`` are copies of one request, so keeping one row per
    ``seq`` is exact. The key is evenly spread, so the shuffle has no hot key.
    """
    return read_table(spark, tables_dir, name).dropDuplicates(["seq"])


def read_log_json(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a request log kept as JSON-lines files, with its declared schema and without copies.

    ``body`` stays the posted JSON text, so later steps can still tell the
    JSON types of its values apart.
    """
    return (spark.read.schema(schemas.TABLES[name]).option("mode", "PERMISSIVE").json(path)
            .dropDuplicates(["seq"]))


def read_jdbc_table(spark: SparkSession, url: str, name: str, properties: dict,
                    partition_column: str = "id", num_partitions: int = 8) -> DataFrame:
    """Read a shop table over JDBC, split on its integer key.

    The key range is queried first (MIN and MAX pushed down to the
    database) so that the scan runs as ``num_partitions`` parallel range
    reads instead of one task.
    """
    bounds = (spark.read.option("pushDownAggregate", "true")
              .jdbc(url, name, properties=properties)
              .agg(F.min(partition_column), F.max(partition_column)).first())
    if bounds is None or bounds[0] is None:
        return spark.read.jdbc(url, name, properties=properties)
    return spark.read.jdbc(url, name, column=partition_column, lowerBound=int(bounds[0]),
                           upperBound=int(bounds[1]) + 1, numPartitions=num_partitions,
                           properties=properties)


@dataclass(frozen=True)
class Shop:
    """The five stored shop tables of one snapshot."""

    product: DataFrame
    category: DataFrame
    product_category: DataFrame
    orders: DataFrame
    lines: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, tables_dir: str) -> "Shop":
        return cls(
            product=read_table(spark, tables_dir, "product"),
            category=read_table(spark, tables_dir, "category"),
            product_category=read_table(spark, tables_dir, "product_category"),
            orders=read_table(spark, tables_dir, "shop_orders"),
            lines=read_table(spark, tables_dir, "order_product"),
        )

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> "Shop":
        """The shop tables saved by :func:`save_bucketed_shop`, with their bucketing."""
        return cls.load(spark, f"{CATALOG_PREFIX}{database}")


# Bucketing of the stored tables: orders and their lines share the order key,
# so joins between them need no shuffle once both are bucketed alike.
BUCKET_KEYS = {"shop_orders": "id", "order_product": "order_id", "product": "id",
               "product_category": "product_id", "category": "id"}


def save_bucketed_shop(spark: SparkSession, tables_dir: str, database: str,
                       buckets: int) -> str:
    """Save all tables in catalog ``database``, the shop tables bucketed and sorted.

    Orders and order lines are bucketed on the order key with the same
    bucket count, so the line-to-order join that most reports start with
    reads matching buckets side by side instead of shuffling both tables.
    Pays one shuffle per table once; every later report reuses the layout.
    Returns the location to pass as ``tables_dir`` (``catalog:<database>``).
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name in schemas.TABLES:
        writer = read_table(spark, tables_dir, name).write.mode("errorifexists")
        if name in BUCKET_KEYS:
            writer = writer.bucketBy(buckets, BUCKET_KEYS[name]).sortBy(BUCKET_KEYS[name])
        writer.format("parquet").saveAsTable(f"{database}.{name}")
    return f"{CATALOG_PREFIX}{database}"


@dataclass(frozen=True)
class Accounts:
    """The stored account tables."""

    accounts: DataFrame
    roles: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, tables_dir: str) -> "Accounts":
        return cls(accounts=read_table(spark, tables_dir, "accounts"),
                   roles=read_table(spark, tables_dir, "account_roles"))
