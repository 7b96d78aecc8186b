"""Owner reports: units sold and waiting per product name, and category rankings.

Both reports exist in two flavours that differ at the edges: the Spark job
counts every joined order line, the database-side report only lines with a
positive quantity and zero-fills every category.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kartwheel.functions.ordering import ranked

OPEN_STATES = ("CREATED", "PENDING")


def units_by_product(lines: DataFrame, orders: DataFrame, positive_only: bool = False) -> DataFrame:
    """``product_id, sold, waiting, lines`` summed over lines whose order exists.

    Lines are reduced to one row per product before any product data is
    joined, so the partial aggregate absorbs a best seller that holds a large
    share of all lines instead of sending them all to one task.
    """
    line_cols = lines.select("order_id", "product_id", "quantity")
    if positive_only:
        line_cols = line_cols.where(F.col("quantity") > 0)
    status = orders.select(F.col("id").alias("order_id"), "status")
    joined = line_cols.join(status, "order_id")
    return joined.groupBy("product_id").agg(
        F.sum(F.when(F.col("status") == "COMPLETE", F.col("quantity")).otherwise(0)).alias("sold"),
        F.sum(F.when(F.col("status").isin(*OPEN_STATES), F.col("quantity")).otherwise(0))
        .alias("waiting"),
        F.count(F.lit(1)).alias("lines"))


def product_statistics(product: DataFrame, lines: DataFrame, orders: DataFrame,
                       positive_only: bool = False) -> DataFrame:
    """``name, sold, waiting`` per exact product name with at least one joined line.

    One pass of conditional sums replaces the two filtered joins and the
    full outer merge of a branch-per-status formulation; products sharing a name merge.
    With ``positive_only`` only lines with quantity > 0 take part.
    """
    per_product = units_by_product(lines, orders, positive_only)
    names = product.select(F.col("id").alias("product_id"), "name")
    return (per_product.join(names, "product_id")
            .groupBy("name")
            .agg(F.sum("sold").cast("long").alias("sold"),
                 F.sum("waiting").cast("long").alias("waiting")))


def category_statistics(product: DataFrame, bridge: DataFrame, category: DataFrame) -> DataFrame:
    """``rank, name, sold``: category names ranked by the stored sold counters.

    Each bridge row counts the product's counter once, so a product linked
    twice counts twice. Ties break by name in code-point order.
    """
    sold = product.select(F.col("id").alias("product_id"), "sold")
    names = category.select(F.col("id").alias("category_id"), F.col("name"))
    per_category = (bridge.select("product_id", "category_id")
                    .join(sold, "product_id")
                    .groupBy("category_id").agg(F.sum("sold").alias("sold")))
    totals = (per_category.join(names, "category_id")
              .groupBy("name").agg(F.sum("sold").cast("long").alias("sold")))
    return ranked(totals, [F.col("sold").desc(), F.col("name").asc()]).select("rank", "name", "sold")


def category_statistics_from_orders(category: DataFrame, bridge: DataFrame, product: DataFrame,
                                    lines: DataFrame, orders: DataFrame) -> DataFrame:
    """``rank, name, sold`` for every category name, from delivered lines with quantity > 0.

    Categories with no products or no sales are listed with 0.
    """
    delivered = (units_by_product(lines, orders, positive_only=True)
                 .select("product_id", "sold"))
    per_category = (bridge.select("product_id", "category_id")
                    .join(delivered, "product_id")
                    .groupBy("category_id").agg(F.sum("sold").alias("sold")))
    totals = (category.select(F.col("id").alias("category_id"), "name")
              .join(per_category, "category_id", "left")
              .groupBy("name")
              .agg(F.coalesce(F.sum("sold"), F.lit(0)).cast("long").alias("sold")))
    return ranked(totals, [F.col("sold").desc(), F.col("name").asc()]).select("rank", "name", "sold")
