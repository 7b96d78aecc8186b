"""Order, customer and basket jobs over the stored shop tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kartwheel.functions.graphs import saved
from kartwheel.functions.ordering import with_running_sum
from kartwheel.operators import insights, reports
from kartwheel.session import fresh_work_dir
from kartwheel.sources import sinks
from kartwheel.sources.tables import Shop

DOCUMENT_ORDERS = 1000  # orders in one line of a customer's document

ORDERS_TO_DELIVER_SQL = "SELECT id, email FROM shop_orders WHERE status = 'CREATED'"

ORDER_HISTORY_SQL = """
WITH cats AS (
  SELECT pc.product_id, list_sort(list_distinct(list(c.name))) AS categories
  FROM product_category pc JOIN category c ON c.id = pc.category_id GROUP BY 1),
docs AS (
  SELECT l.order_id,
         list({'name': p.name, 'price': p.price, 'quantity': l.quantity,
               'categories': COALESCE(cats.categories, [])} ORDER BY l.id) AS products
  FROM order_product l JOIN product p ON p.id = l.product_id
  LEFT JOIN cats ON cats.product_id = p.id GROUP BY 1)
SELECT o.id AS order_id, o.email, o.status, o.timestamp, o.price,
       COALESCE(docs.products, []) AS products
FROM shop_orders o LEFT JOIN docs ON docs.order_id = o.id
"""

EMPTY_ORDERS_SQL = """
SELECT o.id, o.email, o.status, o.timestamp, o.price FROM shop_orders o
WHERE NOT EXISTS (SELECT 1 FROM order_product l WHERE l.order_id = o.id)
"""

ORDER_TOTAL_AUDIT_SQL = """
WITH t AS (
  SELECT o.id, o.price AS stored_price,
         COALESCE((SELECT SUM(l.quantity * p.price) FROM order_product l
                   JOIN product p ON p.id = l.product_id WHERE l.order_id = o.id), 0.0)
           AS current_total
  FROM shop_orders o)
SELECT id, stored_price, current_total, stored_price - current_total AS difference
FROM t WHERE ABS(stored_price - current_total) > 0.1
"""

COUNTER_RECONCILIATION_SQL = """
WITH u AS (
  SELECT l.product_id,
         SUM(CASE WHEN o.status = 'COMPLETE' THEN l.quantity ELSE 0 END) AS s,
         SUM(CASE WHEN o.status IN ('CREATED', 'PENDING') THEN l.quantity ELSE 0 END) AS w
  FROM order_product l JOIN shop_orders o ON o.id = l.order_id GROUP BY l.product_id)
SELECT p.id, p.name, p.sold AS stored_sold, CAST(COALESCE(u.s, 0) AS BIGINT) AS line_sold,
       p.waiting AS stored_waiting, CAST(COALESCE(u.w, 0) AS BIGINT) AS line_waiting
FROM product p LEFT JOIN u ON u.product_id = p.id
WHERE p.sold <> COALESCE(u.s, 0) OR p.waiting <> COALESCE(u.w, 0)
"""

DAILY_SALES_SQL = """
WITH per_order AS (
  SELECT order_id, COUNT(*) AS n, SUM(quantity) AS q FROM order_product GROUP BY order_id)
SELECT CAST(o.timestamp AS DATE) AS day, o.status, COUNT(*) AS orders,
       CAST(COALESCE(SUM(p.n), 0) AS BIGINT) AS lines, CAST(COALESCE(SUM(p.q), 0) AS BIGINT) AS units,
       SUM(o.price) AS revenue
FROM shop_orders o LEFT JOIN per_order p ON p.order_id = o.id
GROUP BY 1, 2
"""

CUSTOMER_SPEND_SQL = """
SELECT LOWER(email) AS email, COUNT(*) AS orders,
       COUNT(*) FILTER (WHERE status = 'COMPLETE') AS delivered,
       COALESCE(SUM(price) FILTER (WHERE status = 'COMPLETE'), 0.0) AS spend,
       MIN(timestamp) AS first_order, MAX(timestamp) AS last_order
FROM shop_orders GROUP BY 1
"""

DELIVERY_BACKLOG_AGING_SQL = """
WITH ref AS (SELECT MAX(timestamp) AS r FROM shop_orders),
aged AS (
  SELECT status, price,
         FLOOR((epoch_us((SELECT r FROM ref)) - epoch_us(timestamp)) / 86400000000.0) AS age
  FROM shop_orders WHERE status IN ('CREATED', 'PENDING'))
SELECT status,
       CASE WHEN age < 2 THEN '0-1' WHEN age <= 7 THEN '2-7' WHEN age <= 30 THEN '8-30'
            ELSE '31+' END AS band,
       COUNT(*) AS orders, SUM(price) AS value
FROM aged GROUP BY 1, 2
"""

MONTHLY_CUSTOMER_COHORTS_SQL = """
WITH m AS (SELECT LOWER(email) AS c, date_trunc('month', CAST(timestamp AS DATE)) AS month
           FROM shop_orders),
first AS (SELECT c, MIN(month) AS cohort FROM m GROUP BY c)
SELECT CAST(f.cohort AS DATE) AS cohort, CAST(m.month AS DATE) AS month,
       COUNT(DISTINCT m.c) AS customers, COUNT(*) AS orders
FROM m JOIN first f USING (c) GROUP BY 1, 2
"""

CATEGORY_TOP_PRODUCTS_SQL = """
WITH sold AS (
  SELECT l.product_id, SUM(l.quantity) AS s FROM order_product l
  JOIN shop_orders o ON o.id = l.order_id WHERE o.status = 'COMPLETE' GROUP BY 1),
members AS (
  SELECT DISTINCT c.name AS category, pc.product_id FROM product_category pc
  JOIN category c ON c.id = pc.category_id),
scored AS (
  SELECT m.category, p.id AS product_id, p.name, CAST(COALESCE(s.s, 0) AS BIGINT) AS sold
  FROM members m JOIN product p ON p.id = m.product_id LEFT JOIN sold s ON s.product_id = p.id),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY category ORDER BY sold DESC, product_id) AS rank
      FROM scored)
SELECT category, CAST(rank AS BIGINT) AS rank, product_id, name, sold FROM r WHERE rank <= 10
"""

PRODUCT_PAIR_COUNTS_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_product)
SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS orders
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
GROUP BY 1, 2 HAVING COUNT(*) >= 20
"""


def _shop(spark: SparkSession, tables_dir: str) -> Shop:
    return Shop.load(spark, tables_dir)


def orders_to_deliver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders still CREATED: the courier's delivery queue."""
    return reports.orders_to_deliver(_shop(spark, tables_dir).orders)


def order_history(spark: SparkSession, tables_dir: str, email: str | None = None) -> DataFrame:
    """Every order as its customer's status document (optionally for one e-mail)."""
    s = _shop(spark, tables_dir)
    return reports.order_history(s.orders, s.lines, s.product, s.product_category, s.category,
                                 email)


def export_order_history(spark: SparkSession, tables_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Every order as its customer's status document, also written as one document per customer.

    The committed attempt folder below ``out_dir`` (by default a new folder
    below the checkpoint folder) holds ``orders.parquet``, which is returned,
    and ``documents.json``. A line there is a document by itself: ``{"email":
    ..., "part": 1, "parts": 1, "orders": [...]}``, with the lower-cased e-mail
    and the orders by id. Customers with over ``DOCUMENT_ORDERS`` orders go on
    in further parts, so no task holds all orders of a very large customer.
    """
    out_dir = out_dir or fresh_work_dir(spark, "order-history")
    if sinks.is_committed(spark, out_dir):
        return sinks.read_output(spark, out_dir, "orders")
    attempt, path = sinks.new_attempt(out_dir)
    order_history(spark, tables_dir).write.mode("errorifexists").option("compression", "zstd") \
        .parquet(f"{path}/orders.parquet")
    history = spark.read.parquet(f"{path}/orders.parquet").withColumn("customer", F.lower("email"))
    # Only large customers need places for their orders; the others' documents are moved once.
    large = saved(history.groupBy("customer").agg(F.count(F.lit(1)).alias("n"))
                  .where(F.col("n") > DOCUMENT_ORDERS).select("customer"), "large-customers")
    in_parts = history.join(large, "customer", "left_semi")
    places = with_running_sum(in_parts.select("order_id", "customer"), ["customer"],
                              [F.col("order_id")], F.lit(1), "before", "all")
    parts = places.select("order_id", (F.floor(F.col("before") / DOCUMENT_ORDERS) + 1).alias("part"),
                          F.ceil(F.col("all") / DOCUMENT_ORDERS).alias("parts"))
    whole = history.join(large, "customer", "left_anti") \
        .withColumns({x: F.lit(1).cast("long") for x in ("part", "parts")})
    order = F.struct("order_id", F.struct("products", "price", "status", "timestamp").alias("document"))
    (whole.unionByName(in_parts.join(parts, "order_id")).groupBy(F.col("customer").alias("email"), "part", "parts")
     .agg(F.transform(F.array_sort(F.collect_list(order)), lambda x: x["document"]).alias("orders"))
     .write.mode("errorifexists").option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
     .json(f"{path}/documents.json"))
    sinks.commit(spark, out_dir, attempt)
    return sinks.read_output(spark, out_dir, "orders")


def empty_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders without order lines."""
    s = _shop(spark, tables_dir)
    return reports.empty_orders(s.orders, s.lines)


def order_total_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose stored total is off by more than 0.1 from current prices."""
    s = _shop(spark, tables_dir)
    return reports.order_total_audit(s.orders, s.lines, s.product)


def counter_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products whose stored counters disagree with their order lines."""
    s = _shop(spark, tables_dir)
    return reports.counter_reconciliation(s.product, s.lines, s.orders)


def daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, lines, units and revenue per UTC day and status."""
    s = _shop(spark, tables_dir)
    return reports.daily_sales(s.orders, s.lines)


def customer_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer e-mail: orders, deliveries, spend, first and last order."""
    return reports.customer_spend(_shop(spark, tables_dir).orders)


def delivery_backlog_aging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open orders by status and age band."""
    return reports.delivery_backlog_aging(_shop(spark, tables_dir).orders)


def monthly_customer_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers by first-order month and their activity in later months."""
    return reports.monthly_customer_cohorts(_shop(spark, tables_dir).orders)


def category_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten best sellers of each category name."""
    s = _shop(spark, tables_dir)
    return reports.category_top_products(s.category, s.product_category, s.product, s.lines,
                                         s.orders)


def product_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product pairs bought together in at least 20 orders."""
    return insights.product_pair_counts(_shop(spark, tables_dir).lines)


def frequent_product_sets(spark: SparkSession, tables_dir: str,
                          min_support: float = 0.001) -> DataFrame:
    """Product sets of up to four items in at least ``min_support`` of orders."""
    return insights.frequent_product_sets(_shop(spark, tables_dir).lines, min_support)


def approx_distinct_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct buyers per product."""
    s = _shop(spark, tables_dir)
    return insights.approx_distinct_buyers(s.lines, s.orders)


def order_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order totals per status."""
    return insights.order_value_quantiles(_shop(spark, tables_dir).orders)
