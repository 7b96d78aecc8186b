"""Global positions and running values over an ordered table without a single-task window.

``row_number().over(Window.orderBy(...))`` moves every row into one task. These
helpers range-partition the table instead, number rows inside each partition,
and add the totals of all earlier partitions. Only one row per partition
(bounded by the shuffle partition setting) ever meets in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kartwheel.session import checkpointed

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def _ranged(df: DataFrame, order: list[Column]) -> DataFrame:
    """``df`` in order, with each row's partition and place in it, saved once.

    Range boundaries are sampled, so a second evaluation could cut elsewhere.
    Everything that depends on the places must therefore read this one copy.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    mid = F.monotonically_increasing_id()
    return (ranged.withColumn("_pos", mid)
            .withColumn("_part", F.shiftright(F.col("_pos"), _LOCAL_BITS))
            .withColumn("_local", F.col("_pos").bitwiseAND((1 << _LOCAL_BITS) - 1))
            .transform(checkpointed))


def with_global_index(df: DataFrame, order: list[Column], index_col: str,
                      start: Column | int = 1) -> DataFrame:
    """Add ``index_col`` = start, start + 1, ... following ``order``.

    The numbers are fixed when this is called, so tables derived from the
    result agree with each other. End ``order`` with a unique key to get the
    same numbers from another call.
    """
    ranged = _ranged(df, order)
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_before"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    # One row per partition: the broadcast side is bounded by the partition count.
    return (ranged.join(F.broadcast(offsets), "_part")
            .withColumn(index_col, (start_col + F.coalesce(F.col("_before"), F.lit(0))
                                    + F.col("_local")).cast("long"))
            .drop("_pos", "_part", "_local", "_before"))


def with_running_max_before(df: DataFrame, order: list[Column], value_col: str,
                            out_col: str) -> DataFrame:
    """Add ``out_col`` = the largest ``value_col`` among all rows strictly earlier in ``order``."""
    ranged = _ranged(df, order)
    part_max = ranged.groupBy("_part").agg(F.max(value_col).alias("_pmax"))
    before = part_max.select(
        "_part",
        F.max("_pmax").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_earlier"))
    local = Window.partitionBy("_part").orderBy("_local").rowsBetween(Window.unboundedPreceding, -1)
    return (ranged.withColumn("_inside", F.max(value_col).over(local))
            .join(F.broadcast(before), "_part")
            .withColumn(out_col, F.greatest("_inside", "_earlier"))
            .drop("_pos", "_part", "_local", "_inside", "_earlier"))


def ranked(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Positions 1, 2, ... of the rows of ``df`` in ``order`` (a total order)."""
    return with_global_index(df, order, rank_col, start=1)


def with_running_sum(df: DataFrame, group: list[str], order: list[Column], value: Column,
                     before_col: str, total_col: str) -> DataFrame:
    """Add the sum of ``value`` over earlier rows of the same group, and over its whole group.

    Rows with equal ``group`` columns (nulls are equal) form a group, ordered by
    ``order``. A group may hold most of the table: its rows stay spread over
    tasks, and only one row per task and group is summed up in one place.
    """
    ranged = _ranged(df.withColumn("_group", F.struct(*group)).withColumn("_value", value),
                     [F.col("_group"), *order])
    parts = ranged.groupBy("_part", "_group").agg(F.sum("_value").alias("_sum"))
    whole = Window.partitionBy("_group")
    earlier = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("_part", "_group", F.sum("_sum").over(earlier).alias("_before"),
                           F.sum("_sum").over(whole).alias(total_col))
    local = Window.partitionBy("_part", "_group").orderBy("_local") \
        .rowsBetween(Window.unboundedPreceding, -1)
    return (ranged.withColumn("_inside", F.sum("_value").over(local))
            .join(offsets, ["_part", "_group"])
            .withColumn(before_col, F.coalesce("_before", F.lit(0)) + F.coalesce("_inside", F.lit(0)))
            .drop("_pos", "_part", "_local", "_group", "_value", "_inside", "_before"))
