"""Sales jobs: searches that sell, recommendations, the sales fact table and customers' data exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kartwheel.functions.graphs import saved
from kartwheel.operators import accounts as acc
from kartwheel.operators import orders as ops
from kartwheel.operators import reports, sales
from kartwheel.operators.customer_export import as_json, customer_documents
from kartwheel.operators.insights import decoded_searches
from kartwheel.session import fresh_work_dir
from kartwheel.sources import sinks
from kartwheel.sources.tables import Accounts, Shop, read_log

PRODUCT_RECOMMENDATIONS_SQL = """
WITH b AS (SELECT DISTINCT l.order_id, l.product_id, LOWER(o.email) AS email FROM order_product l
           JOIN shop_orders o ON o.id = l.order_id JOIN product p ON p.id = l.product_id),
n AS (SELECT product_id, COUNT(*) AS n FROM b GROUP BY 1),
t AS (SELECT x.product_id AS a, y.product_id AS b, COUNT(*) AS both_in FROM b x JOIN b y USING (order_id)
      WHERE x.product_id <> y.product_id GROUP BY 1, 2),
s AS (SELECT a, b, 1000000 * both_in // (na.n + nb.n - both_in) AS strength
      FROM t JOIN n na ON na.product_id = a JOIN n nb ON nb.product_id = b),
r AS (SELECT * FROM s QUALIFY ROW_NUMBER() OVER (PARTITION BY a ORDER BY strength DESC, b) <= 20),
own AS (SELECT DISTINCT email, product_id FROM b),
c AS (SELECT email, r.b AS product_id, CAST(SUM(strength) AS BIGINT) AS score FROM own JOIN r ON r.a = own.product_id
      WHERE NOT EXISTS (SELECT 1 FROM own o WHERE o.email = own.email AND o.product_id = r.b) GROUP BY 1, 2)
SELECT email, ROW_NUMBER() OVER (PARTITION BY email ORDER BY score DESC, product_id) AS rank, product_id, score
FROM c QUALIFY rank <= 10
"""

SALES_FACTS_SQL = """
WITH f AS (
  SELECT l.id AS line_id, l.order_id, l.product_id, l.quantity, CAST(o.timestamp AS DATE) AS day, o.status, o.price AS total,
         (SELECT MIN(a.id) FROM accounts a WHERE LOWER(a.email) = LOWER(o.email)) AS account_id,
         CASE WHEN isfinite(l.quantity * p.price) THEN GREATEST(l.quantity * p.price, 0) ELSE 0 END AS w
  FROM order_product l JOIN shop_orders o ON o.id = l.order_id JOIN product p ON p.id = l.product_id)
SELECT line_id, order_id, product_id, account_id, day, status, quantity,
       total * CASE WHEN SUM(w) OVER o > 0 THEN w / SUM(w) OVER o ELSE 1.0 / COUNT(*) OVER o END AS revenue
FROM f WINDOW o AS (PARTITION BY order_id)
"""

CUSTOMER_DATA_SQL = """
WITH roles AS (
  SELECT user_id, list_sort(list_distinct(list(CASE role_id WHEN 1 THEN 'owner' WHEN 2 THEN 'customer'
         WHEN 3 THEN 'courier' END))) AS roles FROM account_roles WHERE role_id IN (1, 2, 3) GROUP BY 1),
a AS (SELECT LOWER(email) AS email, list({'id': id, 'forename': forename, 'surname': surname,
             'roles': COALESCE(roles, [])} ORDER BY id) AS accounts
      FROM accounts LEFT JOIN roles ON user_id = id GROUP BY 1),
cats AS (SELECT product_id, list_sort(list_distinct(list(c.name))) AS categories
         FROM product_category pc JOIN category c ON c.id = category_id GROUP BY 1),
lines AS (SELECT order_id, list({'categories': COALESCE(categories, []), 'name': p.name, 'price': p.price,
                 'quantity': quantity} ORDER BY l.id) AS products
          FROM order_product l JOIN product p ON p.id = l.product_id LEFT JOIN cats ON cats.product_id = p.id GROUP BY 1),
o AS (SELECT LOWER(email) AS email, list({'products': COALESCE(products, []), 'price': price, 'status': status,
             'timestamp': timestamp} ORDER BY id) AS orders
      FROM shop_orders LEFT JOIN lines ON order_id = id GROUP BY 1),
q AS (SELECT LOWER(email) AS email, list({'ts': ts, 'route': route, 'query': query} ORDER BY seq) AS requests
      FROM (SELECT DISTINCT * FROM access_log WHERE email IS NOT NULL) GROUP BY 1)
SELECT email, COALESCE(accounts, []) AS accounts, COALESCE(orders, []) AS orders, COALESCE(requests, []) AS requests
FROM a FULL JOIN o USING (email) FULL JOIN q USING (email)
"""


def search_sales_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which searches sell: accepted orders credited to the customer's latest search in the day before."""
    product = Shop.load(spark, tables_dir).product
    judged = ops.judge_order_requests(read_log(spark, tables_dir, "order_requests"), product, materialise=True)
    sums = ops.accepted_lines(None, product, judged).groupBy("seq").agg(
        F.sum("quantity").alias("units"), F.sum("line_total").alias("value"))
    placed = judged[0].where(F.col("accepted")).select("seq", "ts", "email").join(sums, "seq", "left")
    return sales.search_attribution(decoded_searches(read_log(spark, tables_dir, "access_log")), placed)


def product_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten products for each customer, from what is ordered together."""
    shop = Shop.load(spark, tables_dir)
    bought = sales.purchases(shop.lines, shop.orders, shop.product).transform(saved, "purchases")
    return sales.recommendations(bought, sales.related_products(bought))


def publish_sales_facts(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write the sales fact table below ``out_dir`` and return it.

    ``facts`` has a folder per month, so that one month is read alone;
    ``quarantine`` holds lines without order or product. Each run writes a new
    version of both, which replaces the last one only when it is complete.
    """
    shop = Shop.load(spark, tables_dir)
    facts, lost = sales.sales_facts(shop.lines, shop.orders, shop.product, Accounts.load(spark, tables_dir).accounts)
    version, path = sinks.new_attempt(out_dir)
    # Rebalancing gives each month few files, and splits a month that is too large for one task.
    facts.withColumn("month", F.date_format("day", "yyyy-MM")).hint("rebalance", "month") \
        .write.partitionBy("month").mode("errorifexists").parquet(f"{path}/facts")
    lost.write.mode("errorifexists").parquet(f"{path}/quarantine")
    sinks.publish(spark, out_dir, version)
    return spark.read.parquet(f"{path}/facts").drop("month")


def sales_fact_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order line with its day, account, status and share of the order's revenue."""
    return publish_sales_facts(spark, tables_dir, fresh_work_dir(spark, "sales-facts"))


def export_customer_data(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write what is held on each customer, as a table and as a JSON document per line (gzip); returns the table.

    A new export replaces the last one below ``out_dir`` only when it is complete.
    """
    shop, people = Shop.load(spark, tables_dir), Accounts.load(spark, tables_dir)
    documents = customer_documents(
        acc.account_profiles(people.accounts, people.roles),
        reports.order_history(shop.orders, shop.lines, shop.product, shop.product_category, shop.category),
        read_log(spark, tables_dir, "access_log"))
    version, path = sinks.new_attempt(out_dir)
    documents.write.mode("errorifexists").option("compression", "zstd").parquet(f"{path}/customers.parquet")
    written = spark.read.parquet(f"{path}/customers.parquet")
    as_json(written).write.mode("errorifexists").option("compression", "gzip").text(f"{path}/customers.json")
    sinks.publish(spark, out_dir, version)
    return written


def customer_data_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Everything held on each customer: accounts, orders and logged requests."""
    return export_customer_data(spark, tables_dir, fresh_work_dir(spark, "customer-data"))
