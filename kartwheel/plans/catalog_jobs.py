"""Catalog upload jobs: records, checks, verdicts and the in-order import."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kartwheel.operators import catalog as cat
from kartwheel.session import fresh_work_dir
from kartwheel.sources import sinks
from kartwheel.sources.catalog_files import catalog_records as split_records
from kartwheel.sources.tables import Shop, read_table


def catalog_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every uploaded file split into numbered CSV records."""
    return split_records(read_table(spark, tables_dir, "catalog_uploads"))


def catalog_line_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rule each record breaks, against the stored catalog."""
    return cat.line_checks(read_table(spark, tables_dir, "catalog_uploads"),
                           read_table(spark, tables_dir, "product"))


def catalog_upload_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each upload judged alone against the stored catalog."""
    uploads = read_table(spark, tables_dir, "catalog_uploads")
    records = split_records(uploads)
    failures = cat.line_checks(uploads, read_table(spark, tables_dir, "product"), records)
    return cat.upload_verdicts(uploads, failures, records)


def write_catalog_import(spark: SparkSession, shop: Shop, uploads: DataFrame, out_dir: str) -> None:
    """Import all uploads in order and write the results below ``out_dir``.

    Writes ``outcome``, ``products_added``, ``categories_added``,
    ``product_category_added`` and full ``product``, ``category`` and
    ``product_category`` snapshots. A committed ``out_dir`` is reused, so a
    restarted run never applies an upload twice.
    """
    if not sinks.is_committed(spark, out_dir):
        result = cat.import_uploads(uploads, shop.product, shop.category, shop.product_category)
        products = result["products"]
        sinks.write_tables(spark, {
            "outcome": result["outcome"],
            "products_added": products,
            "categories_added": result["categories"],
            "product_category_added": result["links"],
            "product": shop.product.unionByName(
                products.select("id", "name", "price", "sold", "waiting")),
            "category": shop.category.unionByName(result["categories"].select("id", "name")),
            "product_category": shop.product_category.unionByName(result["links"]),
        }, out_dir)


def apply_catalog_import(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    """Import all stored uploads (see :func:`write_catalog_import`); returns ``out_dir``."""
    write_catalog_import(spark, Shop.load(spark, tables_dir), read_table(spark, tables_dir, "catalog_uploads"), out_dir)
    return out_dir


def catalog_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import all uploads in upload order; one outcome row per upload."""
    out = apply_catalog_import(spark, tables_dir, fresh_work_dir(spark, "catalog-import"))
    return sinks.read_output(spark, out, "outcome")


def catalog_new_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product rows the import appends, with their category tokens."""
    out = apply_catalog_import(spark, tables_dir, fresh_work_dir(spark, "catalog-import"))
    return sinks.read_output(spark, out, "products_added").select(
        "upload_id", "line_no", "id", "name", "price", "sold", "waiting",
        F.col("categories").alias("categories"))


def catalog_new_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categories the import creates, with their first occurrence."""
    out = apply_catalog_import(spark, tables_dir, fresh_work_dir(spark, "catalog-import"))
    return sinks.read_output(spark, out, "categories_added")
