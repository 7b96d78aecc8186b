"""The nightly close: the day's logs applied to the stored shop, and its new tables published together."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kartwheel.operators.statistics import units_by_product
from kartwheel.plans.catalog_jobs import write_catalog_import
from kartwheel.plans.command_jobs import write_order_commands
from kartwheel.plans.placement_jobs import write_order_placement
from kartwheel.plans.reports import statistics_documents
from kartwheel.session import fresh_work_dir
from kartwheel.sources import sinks
from kartwheel.sources.tables import Shop, read_log, read_table

TABLES = {"product": "product", "category": "category", "product_category": "product_category",
          "shop_orders": "orders", "order_product": "lines"}
LOGS = ("commands", "requests", "uploads")


def close_shop(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    """Apply commands, order requests and uploads in this order; returns the folder of the new shop.

    Each log starts from the tables that the one before left, and commits its
    own result below ``out_dir``. A run that stops is resumed behind the last
    log so committed, and nothing is applied twice. Then the five tables, both
    statistics reports (``documents.parquet``) and the outcome of every command,
    request and upload (``<log>_outcome.parquet``) are written into a new
    folder, which one marker publishes: readers see all of them or none. Any
    job takes the returned folder for its tables, the next close included, if
    the new logs are put beside them.
    """
    if sinks.is_committed(spark, out_dir):
        return published_shop(spark, out_dir)
    shop, done = Shop.load(spark, tables_dir), {log: f"{out_dir}/{log}" for log in LOGS}

    write_order_commands(spark, shop, read_log(spark, tables_dir, "order_commands"), done["commands"])
    shop = replace(shop, orders=sinks.read_output(spark, done["commands"], "shop_orders"),
                   product=sinks.read_output(spark, done["commands"], "product"))

    write_order_placement(spark, shop, read_log(spark, tables_dir, "order_requests"), done["requests"])
    shop = replace(shop, product=sinks.read_output(spark, done["requests"], "product"),
                   orders=shop.orders.unionByName(sinks.read_output(spark, done["requests"], "shop_orders_added")),
                   lines=shop.lines.unionByName(sinks.read_output(spark, done["requests"], "order_product_added")))

    write_catalog_import(spark, shop, read_table(spark, tables_dir, "catalog_uploads"), done["uploads"])
    shop = replace(shop, **{name: sinks.read_output(spark, done["uploads"], name)
                            for name in ("product", "category", "product_category")})

    attempt, path = sinks.new_attempt(out_dir)
    for name, field in TABLES.items():
        getattr(shop, field).write.mode("errorifexists").parquet(f"{path}/{name}.parquet")
    for log, folder in done.items():
        sinks.read_output(spark, folder, "outcome").write.mode("errorifexists").parquet(f"{path}/{log}_outcome.parquet")
    statistics_documents(Shop.load(spark, path)).write.mode("errorifexists").parquet(f"{path}/documents.parquet")
    sinks.commit(spark, out_dir, attempt)
    return published_shop(spark, out_dir)


def published_shop(spark: SparkSession, out_dir: str) -> str:
    """The folder with the tables that a finished close has published below ``out_dir``."""
    return sinks.output_path(spark, out_dir, "").rstrip("/")


def stock_by_name(shop: Shop) -> DataFrame:
    """``name, products, sold, waiting, delivered, outstanding``: counters and order lines of each product name.

    Counters are those stored with the products; ``delivered`` and
    ``outstanding`` are counted from the lines of complete and of open orders.
    Lines are summed per product first, so a best seller's are never gathered.
    """
    units = units_by_product(shop.lines, shop.orders).select(
        F.col("product_id").alias("id"), F.col("sold").alias("delivered"), F.col("waiting").alias("outstanding"))

    def total(name: str) -> F.Column:
        return F.sum(F.coalesce(name, F.lit(0))).cast("long").alias(name)

    return (shop.product.join(units, "id", "left").groupBy("name")
            .agg(F.count(F.lit(1)).alias("products"), *[total(x) for x in ("sold", "waiting", "delivered", "outstanding")]))


def nightly_shop_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all logs to the shop, publish its tables, and report its stock by product name."""
    return stock_by_name(Shop.load(spark, close_shop(spark, tables_dir, fresh_work_dir(spark, "shop-close"))))
