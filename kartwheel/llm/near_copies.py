"""One text of each group of near copies, found with Spark's built-in functions alone.

1. A text's set of hashed shingles is sketched: its smallest hashes are put in
   several random orders, and the first few of each order become a bucket key.
2. Each text of a bucket is compared with two others of it on the full shingle
   sets, so the work grows with the texts and not with their pairs. One is the
   text that meets most others in all its buckets: an original that many have
   edited in different ways is closer to them than they are to each other.
3. Links make connected components.

:mod:`kartwheel.llm.near_dedup` compares all texts of a bucket, with Python on
the executors. Use it where every single link matters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kartwheel.llm.work import components, saved

SAMPLE = 128  # smallest hashes of a set that its sketch is made of
ORDERS, FIRST = 40, 4  # random orders, and hashes of each that make a bucket key


def _with_shingles(texts: DataFrame, width: int) -> DataFrame:
    """``key, shingles``: the distinct hashes of each text's runs of ``width`` words; of all words, if fewer."""
    words = F.filter(F.split(F.lower("text"), r"[\x20\x09-\x0D]+"), lambda x: x != "")
    return (texts.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).select("key", words.alias("words"))
            .select("key", F.array_distinct(F.transform(
                F.sequence(F.lit(1), F.greatest(F.size("words") - (width - 1), F.lit(1))),
                lambda i: F.xxhash64(F.slice("words", i, width)))).alias("shingles")))


def _buckets(sample: Column) -> Column:
    """A bucket key for each random order of ``sample``.

    The outer ``transform`` gives the sample a name. Otherwise Spark puts the
    expression behind it into the inner one and computes it for each order.
    """
    def keys(own: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.lit(ORDERS)), lambda turn: F.xxhash64(turn, F.slice(
            F.sort_array(F.transform(own, lambda x: F.xxhash64(x, turn))), 1, FIRST)))
    return F.transform(F.array(sample), keys)[0]


def near_copies(texts: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """``key, component`` for texts that are near copies of another one.

    Reads ``key`` (a long, equal for equal texts) and ``text``. Two texts are
    linked if their sets of ``width``-word shingles, whatever their case, have
    a Jaccard similarity of at least ``percent`` / 100.
    """
    sketches = saved(_with_shingles(texts, width)
                     .select("key", F.slice(F.sort_array("shingles"), 1, SAMPLE).alias("sample"))
                     .select("key", _buckets(F.col("sample")).alias("buckets")), "sketches")
    rows = sketches.select("key", F.explode("buckets").alias("bucket")).distinct()
    sizes = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    rows = saved(rows.join(sizes, "bucket"), "buckets")
    met = rows.groupBy("key").agg(F.sum("n").alias("met"))
    ends = rows.join(met, "key").groupBy("bucket").agg(
        F.max(F.struct("met", "key"))["key"].alias("centre"), F.min("key").alias("low"))
    pairs = saved(rows.join(ends, "bucket").select(
        F.col("key").alias("a"), F.explode(F.array("centre", "low")).alias("b")).where("a <> b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "pairs")
    compared = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    sets = saved(_with_shingles(texts.join(compared, "key", "left_semi"), width).dropDuplicates(["key"]), "sets")
    both = (pairs.join(sets.select(F.col("key").alias("a"), F.col("shingles").alias("of_a")), "a")
            .join(sets.select(F.col("key").alias("b"), F.col("shingles").alias("of_b")), "b")
            .select("a", "b", F.size(F.array_intersect("of_a", "of_b")).alias("common"),
                    (F.size("of_a") + F.size("of_b")).alias("total")))
    links = both.where(100 * F.col("common") >= percent * (F.col("total") - F.col("common"))).select("a", "b")
    return components(saved(links, "links")).withColumnRenamed("node", "key")
