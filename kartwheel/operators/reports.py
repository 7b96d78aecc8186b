"""Order and customer reports over stored orders and lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kartwheel.functions.text import lower_key
from kartwheel.functions.timeutil import utc_date, utc_month
from kartwheel.operators.search import category_names_by_product
from kartwheel.operators.statistics import units_by_product


def orders_to_deliver(orders: DataFrame) -> DataFrame:
    """``id, email`` of orders still waiting for a courier (status CREATED)."""
    return orders.where(F.col("status") == "CREATED").select("id", "email")


def empty_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders without any order line, with their stored total."""
    return (orders.join(lines.select(F.col("order_id").alias("id")), "id", "left_anti")
            .select("id", "email", "status", "timestamp", "price"))


def order_history(orders: DataFrame, lines: DataFrame, product: DataFrame, bridge: DataFrame,
                  category: DataFrame, email: str | None = None) -> DataFrame:
    """Each order as the customer's status document.

    ``products`` holds one struct per line in line-id order with the product's
    current name and price, the quantity and its category names. Lines of
    missing products are left out; orders without lines get an empty array.
    """
    if email is not None:
        orders = orders.where(lower_key("email") == F.lower(F.lit(email)))
    cats = category_names_by_product(bridge, category)
    details = (product.select(F.col("id").alias("product_id"), "name", "price")
               .join(cats, "product_id", "left"))
    line_docs = (lines.select(F.col("id").alias("line_id"), "order_id", "product_id", "quantity")
                 .join(orders.select(F.col("id").alias("order_id")), "order_id", "left_semi")
                 .join(details, "product_id")
                 .groupBy("order_id")
                 .agg(F.array_sort(F.collect_list(F.struct(
                     "line_id", "name", "price", "quantity",
                     F.coalesce("categories", F.array().cast("array<string>"))
                     .alias("categories")))).alias("docs")))
    element = "struct<name:string,price:double,quantity:bigint,categories:array<string>>"
    products = F.transform("docs", lambda d: F.struct(
        d["name"].alias("name"), d["price"].alias("price"), d["quantity"].alias("quantity"),
        d["categories"].alias("categories")))
    return (orders.select(F.col("id").alias("order_id"), "email", "status", "timestamp", "price")
            .join(line_docs, "order_id", "left")
            .select("order_id", "email", "status", "timestamp", "price",
                    F.coalesce(products, F.array().cast(f"array<{element}>")).alias("products")))


def current_totals(orders: DataFrame, lines: DataFrame, product: DataFrame) -> DataFrame:
    """``id, stored_price, current_total``: each order's lines priced at current prices."""
    priced = (lines.select("order_id", "product_id", "quantity")
              .join(product.select(F.col("id").alias("product_id"), "price"), "product_id")
              .groupBy("order_id")
              .agg(F.sum(F.col("quantity") * F.col("price")).alias("current_total")))
    return (orders.select("id", F.col("price").alias("stored_price"))
            .join(priced.withColumnRenamed("order_id", "id"), "id", "left")
            .select("id", "stored_price",
                    F.coalesce("current_total", F.lit(0.0)).alias("current_total")))


def order_total_audit(orders: DataFrame, lines: DataFrame, product: DataFrame,
                      tolerance: float = 0.1) -> DataFrame:
    """Orders whose stored total is more than ``tolerance`` away from current line prices."""
    totals = current_totals(orders, lines, product) \
        .withColumn("difference", F.col("stored_price") - F.col("current_total"))
    return totals.where(F.abs("difference") > tolerance)


def counter_reconciliation(product: DataFrame, lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Products whose stored ``sold`` / ``waiting`` disagree with their order lines."""
    units = units_by_product(lines, orders).withColumnRenamed("product_id", "id")
    return (product.select("id", "name", F.col("sold").alias("stored_sold"),
                           F.col("waiting").alias("stored_waiting"))
            .join(units, "id", "left")
            .select("id", "name", "stored_sold",
                    F.coalesce("sold", F.lit(0)).cast("long").alias("line_sold"),
                    "stored_waiting",
                    F.coalesce("waiting", F.lit(0)).cast("long").alias("line_waiting"))
            .where((F.col("stored_sold") != F.col("line_sold"))
                   | (F.col("stored_waiting") != F.col("line_waiting"))))


def daily_sales(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders, lines, units and stored revenue per UTC day and status.

    Lines are summed per order first so each order's stored price counts once.
    """
    per_order = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("lines"),
                                              F.sum("quantity").alias("units"))
    return (orders.select("id", "status", "price", utc_date("timestamp").alias("day"))
            .join(per_order.withColumnRenamed("order_id", "id"), "id", "left")
            .groupBy("day", "status")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.coalesce(F.sum("lines"), F.lit(0)).cast("long").alias("lines"),
                 F.coalesce(F.sum("units"), F.lit(0)).cast("long").alias("units"),
                 F.sum("price").alias("revenue"))
            .select("day", "status", "orders", "lines", "units", "revenue"))


def customer_spend(orders: DataFrame) -> DataFrame:
    """Per lower-cased e-mail: orders, delivered orders, delivered spend, first and last order."""
    complete = F.col("status") == "COMPLETE"
    return (orders.groupBy(lower_key("email").alias("email"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count(F.when(complete, 1)).alias("delivered"),
                 F.coalesce(F.sum(F.when(complete, F.col("price"))), F.lit(0.0)).alias("spend"),
                 F.min("timestamp").alias("first_order"),
                 F.max("timestamp").alias("last_order")))


def delivery_backlog_aging(orders: DataFrame) -> DataFrame:
    """Open orders per status and age band, age in whole days before the latest order time."""
    reference = orders.agg(F.max("timestamp")).scalar()
    age = F.floor((F.unix_micros(reference) - F.unix_micros("timestamp")) / F.lit(86_400_000_000))
    band = (F.when(age < 2, "0-1").when(age <= 7, "2-7").when(age <= 30, "8-30")
            .otherwise("31+"))
    return (orders.where(F.col("status").isin("CREATED", "PENDING"))
            .groupBy("status", band.alias("band"))
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("price").alias("value")))


def monthly_customer_cohorts(orders: DataFrame) -> DataFrame:
    """Customers by month of first order, and how many of them order in each later month.

    Orders are first reduced to one row per (customer, month), so a customer
    with a large share of all orders is absorbed by the partial aggregate.
    """
    monthly = (orders.select(lower_key("email").alias("customer"),
                             utc_month("timestamp").alias("month"))
               .groupBy("customer", "month").agg(F.count(F.lit(1)).alias("orders")))
    cohort = monthly.groupBy("customer").agg(F.min("month").alias("cohort"))
    return (monthly.join(cohort, "customer")
            .groupBy("cohort", "month")
            .agg(F.count(F.lit(1)).alias("customers"), F.sum("orders").cast("long").alias("orders"))
            .select("cohort", "month", "customers", "orders"))


def category_top_products(category: DataFrame, bridge: DataFrame, product: DataFrame,
                          lines: DataFrame, orders: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` best-selling products of each category name by delivered units.

    Ranking happens per category name over its distinct products; the sort
    key ends with the product id so ranks are stable.
    """
    sold = units_by_product(lines, orders).select("product_id", "sold")
    members = (bridge.select("product_id", "category_id")
               .join(category.select(F.col("id").alias("category_id"),
                                     F.col("name").alias("category")), "category_id")
               .select("category", "product_id").distinct())
    scored = (members.join(product.select(F.col("id").alias("product_id"), "name"), "product_id")
              .join(sold, "product_id", "left")
              .withColumn("sold", F.coalesce("sold", F.lit(0)).cast("long")))
    order = Window.partitionBy("category").orderBy(F.col("sold").desc(), F.col("product_id"))
    return (scored.withColumn("rank", F.row_number().over(order).cast("long"))
            .where(F.col("rank") <= top)
            .select("category", "rank", "product_id", "name", "sold"))
