"""Group each caller's requests into visits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kartwheel.functions.ordering import with_running_max_before, with_running_sum
from kartwheel.functions.text import lower_key


def customer_visits(log: DataFrame, minutes: int = 60) -> DataFrame:
    """One row for each visit: its caller, number, first and last request, and what was done in it.

    A visit ends when the caller's next request comes more than ``minutes``
    after the last one. Requests are in the order of ``ts`` and ``seq``; rows
    without e-mail are left out. A busy caller's requests stay spread over tasks:
    the request before is the largest one so far, and visits are numbered by a running sum.
    """
    order = [F.col(x) for x in ("email", "ts", "seq")]
    rows = log.where(F.col("email").isNotNull()).select(lower_key("email").alias("email"), "ts", "seq", "route")
    rows = with_running_max_before(rows.withColumn("own", F.struct("email", "ts")), order, "own", "last")
    same = (F.col("last.email") == F.col("email")) & (
        F.unix_micros("ts") - F.unix_micros("last.ts") <= minutes * 60_000_000)
    starts = F.when(F.coalesce(same, F.lit(False)), 0).otherwise(1)
    rows = with_running_sum(rows.select("email", "ts", "seq", "route", starts.alias("starts")), ["email"],
                            order[1:], F.col("starts"), "before", "all") \
        .select("email", (F.col("before") + F.col("starts")).cast("long").alias("visit"), "route", F.struct("ts", "seq").alias("at"))
    visit = ["email", "visit"]
    first_order = rows.where(F.col("route") == "order").groupBy(*visit).agg(F.min("at").alias("ordered"))
    search, order_ = F.col("route") == "search", F.col("route") == "order"
    return rows.join(first_order, visit, "left").groupBy(*visit).agg(
        F.min("at")["ts"].alias("started"), F.max("at")["ts"].alias("ended"),
        F.min_by("route", "at").alias("first_route"), F.max_by("route", "at").alias("last_route"),
        F.count(F.lit(1)).alias("requests"), F.count_if(search).alias("searches"), F.count_if(order_).alias("orders"),
        F.sum(F.when(F.col("ordered").isNotNull(), (search & (F.col("at") < F.col("ordered"))).cast("long")))
        .alias("searches_before_order"))
