"""Column helpers: UTC calendar buckets, dense positions and session settings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from kartwheel.functions.ordering import with_global_index, with_running_max_before
from kartwheel.functions.text import name_key
from kartwheel.session import scale_conf


def test_global_index_and_running_max(spark):
    df = spark.range(0, 500).select((F.col("id") * 7 % 500).alias("k"),
                                    (F.col("id") % 13).alias("v"))
    indexed = with_global_index(df, [F.col("k")], "pos", start=10).collect()
    assert sorted((r.k, r.pos) for r in indexed) == [(k, 10 + k) for k in range(500)]
    running = {r.k: r._m for r in with_running_max_before(
        df, [F.col("k")], "v", "_m").collect()}
    values = {r.k: r.v for r in df.collect()}
    best = None
    for k in range(500):
        assert running[k] == best
        best = values[k] if best is None else max(best, values[k])


def test_scale_conf_sizes_partitions():
    small = scale_conf(total_cores=8, shuffled_bytes=1 << 20)
    assert small["spark.sql.shuffle.partitions"] == "24"
    big = scale_conf(total_cores=4000, shuffled_bytes=2 * (1 << 40))
    assert int(big["spark.sql.shuffle.partitions"]) == 2 * (1 << 40) // (128 << 20)
    assert big["spark.sql.adaptive.advisoryPartitionSizeInBytes"] == "128m"


def test_ids_of_many_wide_rows_are_unique_and_agree_between_tables(spark):
    """More rows than range sampling looks at, with a column that some tables leave out."""
    rows = spark.range(1_000_000).select(
        F.xxhash64("id").alias("key"), F.sha2(F.col("id").cast("string"), 256).alias("other"))
    numbered = with_global_index(rows, [F.col("key")], "number")
    assert numbered.agg(F.count_distinct("number"), F.min("number"), F.max("number")).first() \
        == (1_000_000, 1, 1_000_000)
    slim = numbered.select("key", F.col("number").alias("again"))
    wide = numbered.where("other > '8'")
    assert wide.join(slim, "key").where("number <> again").count() == 0


def test_names_compare_without_marks_and_outer_white_space(spark):
    names = ["\tCafé ", "café", "_Garden", "Garden"]
    row = spark.range(1).select(*[name_key(F.lit(n), underscores_are_spaces=True) for n in names]).first()
    assert list(row) == ["cafe", "cafe", " garden", "garden"]
