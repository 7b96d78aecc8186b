"""Owner statistics reports over one snapshot of the shop tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kartwheel.operators import statistics as stats
from kartwheel.session import checkpoint_root
from kartwheel.sources import sinks
from kartwheel.sources.tables import Shop

# Units delivered and outstanding per product name, written as two filtered
# branches merged by a full outer join (an independent formulation of the report).
PRODUCT_STATISTICS_SQL = """
WITH joined AS (
  SELECT p.name, op.quantity, o.status
  FROM order_product op
  JOIN product p ON p.id = op.product_id
  JOIN shop_orders o ON o.id = op.order_id
),
sold AS (SELECT name, SUM(quantity) AS sold FROM joined WHERE status = 'COMPLETE' GROUP BY name),
waiting AS (SELECT name, SUM(quantity) AS waiting FROM joined
            WHERE status IN ('CREATED', 'PENDING') GROUP BY name),
names AS (SELECT DISTINCT name FROM joined)
SELECT n.name, CAST(COALESCE(s.sold, 0) AS BIGINT) AS sold,
       CAST(COALESCE(w.waiting, 0) AS BIGINT) AS waiting
FROM names n LEFT JOIN sold s ON s.name = n.name LEFT JOIN waiting w ON w.name = n.name
"""

PRODUCT_STATISTICS_POSITIVE_SQL = """
WITH joined AS (
  SELECT p.name, op.quantity, o.status
  FROM order_product op
  JOIN product p ON p.id = op.product_id
  JOIN shop_orders o ON o.id = op.order_id
  WHERE op.quantity > 0
)
SELECT name,
       CAST(SUM(CASE WHEN status = 'COMPLETE' THEN quantity ELSE 0 END) AS BIGINT) AS sold,
       CAST(SUM(CASE WHEN status IN ('CREATED', 'PENDING') THEN quantity ELSE 0 END) AS BIGINT)
         AS waiting
FROM joined GROUP BY name
"""

# Category names ranked by the stored sold counters of their products.
CATEGORY_STATISTICS_SQL = """
WITH totals AS (
  SELECT c.name, CAST(SUM(p.sold) AS BIGINT) AS sold
  FROM product_category pc
  JOIN product p ON p.id = pc.product_id
  JOIN category c ON c.id = pc.category_id
  GROUP BY c.name
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY sold DESC, name ASC) AS BIGINT) AS rank, name, sold
FROM totals
"""

# Every category name ranked by units on delivered lines with quantity > 0.
CATEGORY_STATISTICS_FROM_ORDERS_SQL = """
WITH delivered AS (
  SELECT op.product_id, op.quantity
  FROM order_product op JOIN shop_orders o ON o.id = op.order_id
  WHERE o.status = 'COMPLETE' AND op.quantity > 0
),
per_name AS (
  SELECT c.name, SUM(d.quantity) AS sold
  FROM category c
  JOIN product_category pc ON pc.category_id = c.id
  JOIN delivered d ON d.product_id = pc.product_id
  GROUP BY c.name
),
totals AS (
  SELECT n.name, CAST(COALESCE(s.sold, 0) AS BIGINT) AS sold
  FROM (SELECT DISTINCT name FROM category) n LEFT JOIN per_name s ON s.name = n.name
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY sold DESC, name ASC) AS BIGINT) AS rank, name, sold
FROM totals
"""


def product_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units delivered (``sold``) and outstanding (``waiting``) per product name."""
    shop = Shop.load(spark, tables_dir)
    return stats.product_statistics(shop.product, shop.lines, shop.orders)


def product_statistics_positive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`product_statistics`, counting only lines with quantity > 0."""
    shop = Shop.load(spark, tables_dir)
    return stats.product_statistics(shop.product, shop.lines, shop.orders, positive_only=True)


def category_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category names ranked by their products' stored ``sold`` counters."""
    shop = Shop.load(spark, tables_dir)
    return stats.category_statistics(shop.product, shop.product_category, shop.category)


def category_statistics_from_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every category name ranked by delivered units, zero-filled."""
    shop = Shop.load(spark, tables_dir)
    return stats.category_statistics_from_orders(shop.category, shop.product_category,
                                                 shop.product, shop.lines, shop.orders)


def statistics_documents(shop: Shop) -> DataFrame:
    """``report, entries, document`` for both reports over one snapshot of ``shop``.

    Product entries are ``{name, sold, waiting}`` objects in no particular
    order; category entries are names in rank order.
    """
    products = stats.product_statistics(shop.product, shop.lines, shop.orders)
    categories = stats.category_statistics(shop.product, shop.product_category, shop.category)
    product_doc = sinks.json_document(
        products, "statistics", F.struct("name", "sold", "waiting"))
    category_doc = sinks.json_document(
        categories.withColumnRenamed("rank", "_order"), "statistics", F.col("name"))
    return (product_doc.select(F.lit("product_statistics").alias("report"), "entries", "document")
            .unionByName(category_doc.select(F.lit("category_statistics").alias("report"),
                                             "entries", "document")))


def export_statistics(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write both statistics documents below ``out_dir`` and return them.

    Both documents are written into a new attempt folder, as a table and as
    ``product_statistics.json`` and ``category_statistics.json``; the commit
    marker is written only after both are complete, so a reader never sees
    half an export, and a committed folder is reused as it is.
    """
    if not sinks.is_committed(spark, out_dir):
        docs = statistics_documents(Shop.load(spark, tables_dir))
        attempt, path = sinks.new_attempt(out_dir)
        docs.write.mode("errorifexists").parquet(f"{path}/documents.parquet")
        written = spark.read.parquet(f"{path}/documents.parquet")
        for report in ("product_statistics", "category_statistics"):
            (written.where(F.col("report") == report).select("document")
             .write.mode("errorifexists").text(f"{path}/{report}.json"))
        sinks.commit(spark, out_dir, attempt)
    return sinks.read_output(spark, out_dir, "documents")


def publish_statistics(spark: SparkSession, tables_dir: str, export_root: str,
                       run_name: str) -> DataFrame:
    """Export below ``export_root/run_name`` and then record it as the latest export.

    ``export_root/LATEST`` is an append-only log of published runs; the
    latest entry is the current export. An entry is added only after both
    documents of the run are committed, so the previous export stays current
    until the new one is whole.
    """
    docs = export_statistics(spark, tables_dir, f"{export_root}/{run_name}")
    sinks.publish(spark, export_root, run_name)
    return docs


def latest_statistics_run(spark: SparkSession, export_root: str) -> str:
    """Name of the most recently published export run."""
    return sinks.latest(spark, export_root)


def statistics_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both owner reports as JSON documents, published in place of the last export once both are whole."""
    return publish_statistics(spark, tables_dir, f"{checkpoint_root(spark)}/statistics-export", f"run-{uuid.uuid4().hex[:12]}")
