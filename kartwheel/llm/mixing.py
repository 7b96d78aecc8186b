"""Mix sources to target weights: how often each document goes into the training data.

A source whose budget is larger than all its text is repeated in complete
epochs. What is left of a budget is drawn without replacement: every document
gets an exponential random key divided by its quality weight, and documents are
taken in ascending order of their keys until the budget is full. So a document
of twice the weight is twice as likely to be next (Efraimidis and Spirakis).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kartwheel.functions.ordering import with_global_index, with_running_sum
from kartwheel.llm.work import saved
from kartwheel.sources.tables import table_path

WORD = r"[^\x20\x09-\x0D]+"


def budgets(sources: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """``source, source_size, target``: words that the mix wants from each source.

    ``sources`` has ``source, source_size``. Sources take the ``weights`` in
    turn, in the order of their names (null last), and divide ``share`` times
    all sizes by them. No target exceeds ``most`` times its source's size; what
    a source can't take goes to the others by weight. Targets are capped in the
    order of size per weight, so two running sums tell where capping ends,
    however many sources there are. If all can't take the whole share
    (``share`` >= ``most``), each gets its cap.
    """
    place = with_global_index(sources.withColumn("mix", F.lit(0)), [F.asc_nulls_last("source")], "place", start=0)
    own = F.element_at(F.array(*[F.lit(float(x)) for x in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    rows = place.select("mix", "source", "source_size", own.alias("weight"),
                        (F.col("source_size") * most / own).alias("ratio"))
    order = [F.col("ratio"), F.asc_nulls_last("source")]
    rows = with_running_sum(rows, ["mix"], order, F.col("source_size"), "size_before", "size_all")
    rows = with_running_sum(rows, ["mix"], order, F.col("weight"), "weight_before", "weight_all")
    # Words for each unit of weight if exactly the earlier sources are capped.
    level = (F.col("size_all") * share - F.col("size_before") * most) / (F.col("weight_all") - F.col("weight_before"))
    rows = saved(rows.withColumn("level", level), "source-levels")
    first_free = rows.where(F.col("level") < F.col("ratio")) \
        .agg(F.min_by("level", F.struct("ratio", F.col("source").isNull(), "source"))).scalar()
    return rows.select("source", "source_size", F.least(
        F.col("source_size") * most, F.coalesce(first_free * F.col("weight"), F.col("source_size") * most))
        .alias("target"))


def draw_key(weight: Column, *identity: Column, seed: int) -> Column:
    """An exponential random number with rate ``weight``, always the same for one document.

    Without a positive weight it is infinite: such a document comes last.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *identity), 11) + 0.5) / float(1 << 53)
    return F.when(weight > 0, -F.log(uniform) / weight).otherwise(float("inf"))


def mixed(docs: DataFrame, weights: list[float], share: float = 1.5, most: float = 2.0, seed: int = 1,
          quality: DataFrame | None = None) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` for each row of ``docs`` (``doc_id, source, text``).

    ``size`` is the number of words (null: 0) and ``taken`` how many of them
    the mix uses, repeats included: a document is used as a whole, as often as
    its source has complete epochs and perhaps once more. The draw ends at the
    document that the budget cuts, which is in if at least half of it fits;
    so a source misses its ``target`` by half a document at most. ``quality``
    (``doc_id, quality``, one row for each id) has weights for the draw; a
    document without one weighs 1, and one of weight zero or less comes last.
    Repeated rows are documents of their own. No rows give no rows.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = saved(docs.select("doc_id", "source", size.alias("size")), "document-sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    found = saved(budgets(sources, weights, share, most).withColumnRenamed("source", "own"), "source-budgets")
    weight = F.lit(1.0)
    if quality is not None:
        sized = sized.join(quality.select("doc_id", "quality"), "doc_id", "left")
        weight = F.coalesce(F.col("quality").cast("double"), weight)
    drawn = with_running_sum(
        sized.select("doc_id", "source", "size", draw_key(weight, F.col("doc_id"), seed=seed).alias("key")),
        ["source"], [F.col("key"), F.col("doc_id"), F.col("size")], F.col("size"), "before", "in_source")
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.col("target") - F.col("epochs") * F.col("source_size")
    again = F.col("before") + F.col("size") / 2 <= rest
    return (drawn.join(found, F.col("source").eqNullSafe(F.col("own"))).withColumn("epochs", epochs)
            .select("doc_id", "size", "source_size", "target",
                    (F.col("size") * (F.col("epochs") + again.cast("long"))).cast("long").alias("taken")))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents mixed to 150 % of their words, sources weighing 5, 2 and 1 in turn.

    In the draw, documents labelled as good weigh 2 and those labelled as bad
    a half; the others weigh 1.
    """
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    labels = spark.read.parquet(table_path(tables_dir, "labels")).where(F.col("quality").isNotNull())
    quality = labels.groupBy("doc_id").agg(F.when(F.max("quality") > 0, 2.0).otherwise(0.5).alias("quality"))
    return mixed(docs, [5, 2, 1], quality=quality)
