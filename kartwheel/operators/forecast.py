"""Demand forecast and order-completion model over the order history."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kartwheel.functions.timeutil import (utc_date, utc_hour_of_day, utc_week_start,
                                          utc_weekday)
from kartwheel.session import checkpointed

DAY_MICROS = 86_400_000_000
WEEK_MICROS = 7 * DAY_MICROS


def weekly_delivered_units(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """``product_id, week_start, units``: delivered units per product and order week (UTC, Monday)."""
    complete = orders.where(F.col("status") == "COMPLETE") \
        .select(F.col("id").alias("order_id"), utc_week_start("timestamp").alias("week_start"))
    return (lines.select("order_id", "product_id", "quantity").join(complete, "order_id")
            .groupBy("product_id", "week_start").agg(F.sum("quantity").alias("units")))


def demand_forecast(orders: DataFrame, lines: DataFrame, product: DataFrame,
                    decay: float = 0.7) -> DataFrame:
    """``product_id, week_start, forecast_units`` for the week after the latest order.

    The forecast is an exponentially weighted mean of the delivered units of
    all full weeks, missing weeks counting as 0: each week weighs ``decay``
    times the one after it. The week of the latest order is left out, as it
    may not be over.
    Written as one aggregation, so no product's history meets in one task.
    """
    latest = orders.agg(F.max(utc_week_start("timestamp"))).scalar()
    target = F.timestamp_micros(F.unix_micros(latest) + F.lit(WEEK_MICROS))
    weekly = weekly_delivered_units(orders, lines)
    age = F.round((F.unix_micros(target) - F.unix_micros("week_start")) / F.lit(WEEK_MICROS)) \
        .cast("int")
    full = weekly.withColumn("_age", age).where(F.col("_age") >= 2)
    weighted = full.groupBy("product_id").agg(
        (F.sum(F.col("units") * F.pow(F.lit(decay), F.col("_age") - 2)) * F.lit(1 - decay))
        .alias("_f"))
    return (product.select(F.col("id").alias("product_id"))
            .join(weighted, "product_id", "left")
            .select("product_id", target.alias("week_start"),
                    F.coalesce("_f", F.lit(0.0)).alias("forecast_units")))


def order_features(orders: DataFrame, lines: DataFrame, product: DataFrame,
                   settle_days: int = 180) -> DataFrame:
    """What is known of each order when it is placed, as columns :data:`FEATURES`.

    These are its size, value, dearest product, hour and weekday, how many
    orders the customer placed on earlier days, and which share completed of
    those placed at least ``settle_days`` earlier; later ones may have completed
    only after this order was placed. A customer's history is counted per day
    first, so the running sums have one row a day, however many orders they place.
    """
    prices = product.select(F.col("id").alias("product_id"), F.col("price").alias("_price"))
    per_order = (lines.join(prices, "product_id", "left").groupBy(F.col("order_id").alias("id"))
                 .agg(F.count(F.lit(1)).alias("n_lines"), F.sum("quantity").alias("units"),
                      F.max("_price").alias("top_price")))
    customer, day = F.lower("email").alias("_c"), F.unix_date(utc_date("timestamp")).alias("_d")
    days = orders.groupBy(customer, day).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("status") == "COMPLETE").alias("_k"))
    by_day = Window.partitionBy("_c").orderBy("_d")
    placed = by_day.rangeBetween(Window.unboundedPreceding, -1)
    settled = by_day.rangeBetween(Window.unboundedPreceding, -settle_days)
    history = days.select("_c", "_d", F.sum("_n").over(placed).alias("earlier"), F.try_divide(
        F.sum("_k").over(settled), F.sum("_n").over(settled)).alias("complete_share"))
    known = (orders.select("id", "status", "timestamp", "price", customer, day,
                           utc_hour_of_day("timestamp").alias("hour"),
                           utc_weekday("timestamp").alias("weekday"))
             .join(per_order, "id", "left").join(history, ["_c", "_d"], "left"))
    return known.select("id", "status", "timestamp", *[
        F.coalesce(F.col(c).cast("double"), F.lit(0.5 if c == "complete_share" else 0.0)).alias(c)
        for c in FEATURES])


FEATURES = ["n_lines", "units", "top_price", "price", "hour", "weekday", "earlier",
            "complete_share"]


def completion_model(orders: DataFrame, lines: DataFrame, product: DataFrame,
                     settle_days: int = 180, validation_share: float = 0.2):
    """Learn from settled orders which orders complete, and score every open one.

    An order is settled once ``settle_days`` have passed up to the latest
    order: if it hasn't completed by then, it counts as one that won't. The
    newest ``validation_share`` of settled orders are first held out to measure
    accuracy against always predicting the majority of the others. Returns
    ``(scored, model, metrics)``; ``scored`` has ``id, timestamp, probability,
    predicted``. Raises ``ValueError`` if no order is settled.
    """
    feats = order_features(orders, lines, product, settle_days) \
        .withColumn("label", (F.col("status") == "COMPLETE").cast("double")) \
        .withColumn("_t", F.unix_micros("timestamp")).transform(checkpointed)
    latest = feats.agg(F.max("_t")).first()[0]
    settled = feats.where(F.col("_t") <= (latest or 0) - settle_days * DAY_MICROS)
    cut = settled.approxQuantile("_t", [1.0 - validation_share], 0.001)
    if not cut:
        raise ValueError(f"No order is at least {settle_days} days older than the latest one.")
    train, held = settled.where(F.col("_t") <= cut[0]), settled.where(F.col("_t") > cut[0])
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(maxIter=50, regParam=0.01, standardization=True)])
    majority = 1.0 if train.agg(F.avg("label")).first()[0] >= 0.5 else 0.0
    checked = pipeline.fit(train).transform(held).agg(
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg((F.col("label") == F.lit(majority)).cast("double")).alias("baseline")).first()
    final = pipeline.fit(settled)
    scored = final.transform(feats.where(F.col("status") != "COMPLETE")).select(
        "id", "timestamp", vector_to_array("probability")[1].alias("probability"),
        (F.col("prediction") == 1.0).alias("predicted"))
    return scored, final, checked.asDict()
