"""What sells: orders credited to searches, products bought together, and the sales fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kartwheel.functions.graphs import saved
from kartwheel.functions.ordering import with_running_max_before
from kartwheel.functions.text import lower_key
from kartwheel.functions.timeutil import utc_date

DAY_MICROS = 86_400_000_000
STRENGTH_UNIT = 1_000_000  # strengths are whole millionths
LARGE_CUSTOMER = 10_000  # different products
TASK_LISTS = 100_000  # lists of related products that one task takes apart


def latest_before(events: DataFrame, earlier: DataFrame, key: str, carry: list[str]) -> DataFrame:
    """``events`` with ``found``: the latest row of ``earlier`` with the same ``key``, no later than the event.

    Both have ``key, ts, seq``; of rows at the same time, the larger ``seq`` is
    the later one. ``found`` holds ``key, ts, seq`` and the ``carry`` columns of
    ``earlier``, or is null. Both tables are put into one order by key and time,
    where the match is the largest row so far: a key with a large share of all
    rows is spread over tasks, and no range of times is ever joined.
    """
    mark = F.struct(key, "ts", "seq", *carry)
    both = events.withColumn("found", F.lit(None)).withColumn("is_event", F.lit(True)).unionByName(
        earlier.select(key, "ts", "seq", mark.alias("mark"), F.lit(False).alias("is_event")), allowMissingColumns=True)
    both = with_running_max_before(both.drop("found"), [F.col(x) for x in (key, "ts", "is_event", "seq")], "mark", "found")
    same = F.col(f"found.{key}") == F.col(key)
    return both.where("is_event").withColumn("found", F.when(same, F.col("found"))).drop("mark", "is_event")


def search_attribution(searches: DataFrame, orders: DataFrame, hours: int = 24) -> DataFrame:
    """``name_term, category_term, searches, orders, units, value`` for each pair of searched terms.

    ``searches`` are decoded (``seq, ts, email, name_term, category_term``),
    ``orders`` have ``seq, ts, email, units, value``. An order counts for the
    customer's latest search, if that was at most ``hours`` before it.
    """
    terms = ["name_term", "category_term"]
    searches = searches.select("seq", "ts", lower_key("email").alias("customer"),
                               *[F.coalesce(F.lower(x), F.lit("")).alias(x) for x in terms])
    credited = latest_before(orders.withColumn("customer", lower_key("email")).drop("email"),
                             searches.where(F.col("customer").isNotNull()), "customer", terms)
    near = F.unix_micros("ts") - F.unix_micros("found.ts") <= hours * 3_600_000_000
    sold = credited.where(near).groupBy(*[F.col(f"found.{x}").alias(x) for x in terms]).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("units").alias("units"), F.sum("value").alias("value"))
    return (searches.groupBy(*terms).agg(F.count(F.lit(1)).alias("searches")).join(sold, terms, "left")
            .select(*terms, "searches", *[F.coalesce(x, F.lit(0)).cast(kind).alias(x) for x, kind in (
                ("orders", "long"), ("units", "long"), ("value", "double"))]))


def purchases(lines: DataFrame, orders: DataFrame, product: DataFrame) -> DataFrame:
    """``order_id, product_id, email``: the different products of each order, if both are stored."""
    return (lines.select("order_id", "product_id").distinct()
            .join(product.select(F.col("id").alias("product_id")), "product_id", "left_semi")
            .join(orders.select(F.col("id").alias("order_id"), lower_key("email").alias("email")), "order_id"))


def related_products(bought: DataFrame, top: int = 20) -> DataFrame:
    """``product_id, related``: the ``top`` products most often in the same orders, as ``product_id, strength``.

    The strength of two products is the share of the orders with either of
    them that hold both, in whole millionths. Ties go to the smaller id.
    """
    each = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    # There are far more pairs than purchases, so the counts join the purchases.
    counted = bought.select("order_id", "product_id").join(each, "product_id")
    sides = [counted.select("order_id", F.col("product_id").alias(x), F.col("n").alias(f"n_{x}")) for x in ("a", "b")]
    together = (sides[0].join(sides[1], "order_id").where(F.col("a") < F.col("b"))
                .groupBy("a", "b", "n_a", "n_b").agg(F.count(F.lit(1)).alias("both")))
    strength = F.floor(F.lit(STRENGTH_UNIT) * F.col("both") / (F.col("n_a") + F.col("n_b") - F.col("both")))
    pairs = together.select(strength.alias("strength"), F.explode(F.array(
        F.struct(F.col("a").alias("of"), F.col("b").alias("product_id")),
        F.struct(F.col("b").alias("of"), F.col("a").alias("product_id")))).alias("pair"))
    order = Window.partitionBy("of").orderBy(F.desc("strength"), "product_id")
    return (pairs.select("pair.*", "strength").withColumn("place", F.row_number().over(order))
            .where(F.col("place") <= top).groupBy(F.col("of").alias("product_id"))
            .agg(F.collect_list(F.struct("product_id", "strength")).alias("related")))


def recommendations(bought: DataFrame, related: DataFrame, top: int = 10) -> DataFrame:
    """``email, rank, product_id, score``: what each customer may want and has not ordered yet.

    A product's score is the sum of its strengths to the customer's products
    that list it as related. Short lists of related products are sent to their
    customer as they are and taken apart there, as that moves far less than a
    row for each product in them. Customers with over ``LARGE_CUSTOMER``
    products are spread over tasks by product instead.
    """
    owned = saved(bought.select("email", "product_id").distinct(), "owned")
    large = saved(owned.groupBy("email").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > LARGE_CUSTOMER)
                  .select("email"), "large-customers")
    lists = owned.join(related.select("product_id", F.col("related.product_id").alias("ids"),
                                      F.col("related.strength").cast("array<int>").alias("strengths")), "product_id", "left")

    def scores(lists: DataFrame) -> DataFrame:
        own = F.array(F.struct(F.col("product_id").alias("ids"), F.lit(None).cast("int").alias("strengths")))
        reached = F.concat(own, F.coalesce(F.arrays_zip("ids", "strengths"), F.array().cast("array<struct<ids:bigint,strengths:int>>")))
        return (lists.select("email", F.explode(reached).alias("x")).groupBy("email", F.col("x.ids").alias("product_id"))
                .agg(F.sum("x.strengths").alias("score"), F.max(F.col("x.strengths").isNull()).alias("owned")))

    # Lists grow twentyfold when taken apart, so tasks are sized by their number and not by bytes.
    tasks = owned.count() // TASK_LISTS + 1
    scored = scores(lists.join(large, "email", "left_anti").repartition(tasks, "email")) \
        .unionByName(scores(lists.join(large, "email", "left_semi")))
    order = Window.partitionBy("email").orderBy(F.desc("score"), "product_id")
    return (scored.where(~F.col("owned")).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("email", "rank", "product_id", "score"))


def sales_facts(lines: DataFrame, orders: DataFrame, product: DataFrame, accounts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(facts, quarantined)``: each order line with its day, account, status and revenue; and lines without order or product.

    An order's stored total is split over its lines by quantity times current
    price (0 if negative or not finite), and equally if that is 0 for all.
    """
    price = product.select(F.col("id").alias("product_id"), F.col("price").alias("unit_price"), F.lit(True).alias("has_product"))
    of_order = orders.select(F.col("id").alias("order_id"), utc_date("timestamp").alias("day"), "status",
                             F.col("price").alias("total"), lower_key("email").alias("customer"), F.lit(True).alias("has_order"))
    rows = lines.select(F.col("id").alias("line_id"), "order_id", "product_id", "quantity") \
        .join(price, "product_id", "left").join(of_order, "order_id", "left")
    whole = F.col("has_product").isNotNull() & F.col("has_order").isNotNull()
    reason = F.when(F.col("has_order").isNull(), "no such order").otherwise("no such product")
    quarantined = rows.where(~whole).select("line_id", "order_id", "product_id", "quantity", reason.alias("reason"))

    value = F.col("quantity") * F.col("unit_price")
    weight = F.when((value > 0) & (value < float("inf")), value).otherwise(0.0)
    rows = rows.where(whole).withColumn("weight", weight)
    sums = rows.groupBy("order_id").agg(F.sum("weight").alias("weights"), F.count(F.lit(1)).alias("n"))
    account = accounts.groupBy(lower_key("email").alias("customer")).agg(F.min("id").alias("account_id"))
    share = F.when(F.col("weights") > 0, F.col("weight") / F.col("weights")).otherwise(1 / F.col("n"))
    return rows.join(sums, "order_id").join(account, "customer", "left").select(
        "line_id", "order_id", "product_id", "account_id", "day", "status", "quantity",
        (F.col("total") * share).alias("revenue")), quarantined
