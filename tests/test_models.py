"""Near-duplicate names, demand forecast and completion model."""

from __future__ import annotations

import math

import duckdb
from pyspark.sql import functions as F

from kartwheel.operators import forecast


def test_completion_model_finds_a_planted_signal(spark):
    # Made-up orders, three a day for 600 days: those of ten units never complete.
    big = F.pmod(F.xxhash64("id"), F.lit(2)) == 0
    orders = spark.range(1800).select(
        "id", F.lit(10.0).alias("price"),
        F.timestamp_seconds(F.col("id") * 28_800 + 1_700_000_000).alias("timestamp"),
        F.concat(F.lit("c"), F.col("id") % 50, F.lit("@example.org")).alias("email"),
        F.when(big, "PENDING").when(F.col("id") >= 1500, "CREATED").otherwise("COMPLETE")
        .alias("status"))
    lines = spark.range(1800).select("id", F.col("id").alias("order_id"), F.lit(1).alias("product_id"),
                                     F.when(big, 10).otherwise(1).alias("quantity"))
    product = spark.createDataFrame([(1, "Lamp", 1.0)], "id long, name string, price double")
    scored, _, metrics = forecast.completion_model(orders, lines, product)
    assert metrics["accuracy"] > 0.95 > metrics["baseline"] + 0.2
    units = {r.order_id: r.quantity for r in lines.collect()}
    rows = scored.collect()
    assert {r.id for r in rows} == {i for i, n in units.items() if n == 10 or i >= 1500}
    assert all(r.predicted == (units[r.id] == 1) for r in rows)
