"""Remove lines that many sites share, such as licence notes, menus and cookie texts.

Each line's sites are counted with a HyperLogLog sketch; sketches of parts of
the data merge in the aggregation. Only lines whose estimate lies near the
threshold are counted exactly. A text that many sites have copied consists of
such lines, too. To keep it, count sites without copies and cut the lines found
so from the whole corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kartwheel.llm.near_copies import near_copies
from kartwheel.llm.work import saved
from kartwheel.sources.tables import table_path

SKETCH_BITS = 10  # 1,024 registers: a standard error of 3.3 %
MARGIN = 0.15  # estimates within this share of the threshold are counted exactly


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _mark(line: Column) -> Column:
    """A line's hash without white space around it."""
    return F.xxhash64(F.btrim(line, F.lit(" \t\r\x0b\x0c")))


def _marks(text: Column) -> Column:
    """The distinct hashes of a text's lines that aren't empty.

    Select them first and explode them in a second step with ``explode_outer``:
    what stands beside an ``explode`` is computed for each line, and for a plain
    ``explode`` Spark adds filters that compute the hashes two more times.
    """
    return F.array_remove(F.array_distinct(F.transform(_lines(text), _mark)), F.xxhash64(F.lit("")))


def _on_many_sites(rows: DataFrame, min_sites: int) -> DataFrame:
    """``line``: those of ``rows`` (``site, line``) on at least ``min_sites`` different sites."""
    rows = rows.where(F.col("line").isNotNull() & F.col("site").isNotNull())
    counted = saved(rows.groupBy("line").agg(
        F.count(F.lit(1)).alias("n"), F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_BITS)).alias("sites"))
        .where((F.col("n") >= min_sites) & (F.col("sites") >= min_sites * (1 - MARGIN))), "lines")
    sure = F.col("sites") > min_sites * (1 + MARGIN)
    exact = (rows.join(counted.where(~sure).select("line"), "line").distinct()
             .groupBy("line").agg(F.count(F.lit(1)).alias("sites")).where(F.col("sites") >= min_sites))
    return counted.where(sure).select("line").union(exact.select("line"))


def shared_lines(docs: DataFrame, site: str = "source", min_sites: int = 10) -> DataFrame:
    """``line``: hashes of the lines on at least ``min_sites`` different sites.

    Reads ``text`` and the column ``site``; rows without a site count for none.
    """
    return _on_many_sites(docs.where(F.col("text").isNotNull()).select(
        F.col(site).cast("string").alias("site"), _marks(F.col("text")).alias("marks"))
        .select("site", F.explode_outer("marks").alias("line")), min_sites)


def shared_lines_without_copies(docs: DataFrame, site: str = "source", min_sites: int = 10,
                                percent: int = 80) -> DataFrame:
    """``line``: hashes of the lines on at least ``min_sites`` different sites, near copies left out.

    Of each group of texts that share at least ``percent`` % of their shingles,
    only the one with the smallest ``doc_id`` counts. Leaving copies out never
    adds a site to a line, so only lines on ``min_sites`` sites and the texts
    that hold them are looked at. Those texts are moved once, to be compared;
    sites are counted over the hashes of their lines.
    """
    common = saved(shared_lines(docs, site, min_sites), "common")
    key = F.xxhash64("text").alias("key")
    held = saved(docs.select("doc_id", F.col(site).cast("string").alias("site"), key,
                             _marks(F.col("text")).alias("marks"))
                 .select("doc_id", "site", "key", F.explode_outer("marks").alias("line"))
                 .join(common, "line", "left_semi"), "held")
    texts = saved(docs.select(key, "text").join(held.select("key").distinct(), "key", "left_semi")
                  .dropDuplicates(["key"]), "holders")
    groups = near_copies(texts, percent)
    first = (held.groupBy("key").agg(F.min(F.struct("doc_id", "key", "site")).alias("row"))
             .join(groups, "key", "left")
             .groupBy("component", F.when(F.col("component").isNull(), F.col("key")).alias("alone"))
             .agg(F.min("row").alias("row")).select("row.key", "row.site"))
    return _on_many_sites(held.select("key", "line").distinct().join(first, "key").select("site", "line"), min_sites)


def without_shared_lines(docs: DataFrame, site: str = "source", min_sites: int = 10,
                         found_in: DataFrame | None = None, shared: DataFrame | None = None) -> DataFrame:
    """``docs`` with shared lines cut out of ``text``, and ``n_lines`` and ``n_removed`` of each.

    All rows, the order of lines and all other columns stay; a null text stays
    null and has no lines. Empty lines are never removed. Existing columns
    named ``n_lines`` or ``n_removed`` are replaced. The lines are those shared
    in ``docs``, or in ``found_in`` if given, or those of ``shared`` (``line``)
    if they are known already.
    """
    if shared is None:
        shared = shared_lines(docs if found_in is None else found_in, site, min_sites)
    shared = saved(shared, "shared")
    key = F.xxhash64("text")
    found = (docs.select(key.alias("key"), _marks(F.col("text")).alias("marks"))
             .select("key", F.explode_outer("marks").alias("line"))
        .join(shared, "line").groupBy("key").agg(F.collect_set("line").alias("drop")))
    # What is found grows with the documents, so it is never broadcast.
    rows = docs.select(F.struct("*").alias("row"), key.alias("key")) \
        .join(saved(found, "found").hint("merge"), "key", "left") \
        .withColumn("lines", _lines(F.col("row.text")))
    kept = F.when(F.col("drop").isNull(), F.col("lines")).otherwise(F.filter(
        "lines", lambda x: ~F.array_contains("drop", _mark(x))))
    total = F.when(F.col("lines").isNull(), 0).otherwise(F.size("lines"))
    same = [c for c in docs.columns if c not in ("text", "n_lines", "n_removed")]
    return rows.withColumn("kept", kept).select(
        *[F.col("row")[c].alias(c) if c in same else F.array_join("kept", "\n").alias("text")
          for c in docs.columns if c in (*same, "text")],
        total.alias("n_lines"),
        (total - F.when(F.col("lines").isNull(), 0).otherwise(F.size("kept"))).alias("n_removed"))


def line_dedup_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that at least ten sources share."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text", "source")
    return without_shared_lines(docs).drop("source")
