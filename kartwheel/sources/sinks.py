"""Writers: table sets committed as a unit, JDBC tables and JSON documents.

Nothing is ever overwritten or deleted. A job that changes tables writes
every output into a new attempt folder below its output folder and then
writes the ``_COMMITTED`` marker naming that attempt. A rerun after a stop
finds the marker and reuses the committed outputs; without a marker it
writes a fresh attempt, leaving any unfinished one untouched. Ids are
derived from the inputs, so a fresh attempt produces the same rows.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MARKER = "_COMMITTED"


def committed_attempt(spark: SparkSession, out_dir: str) -> str | None:
    """Name of the committed attempt folder of ``out_dir``, or None."""
    try:
        rows = spark.read.text(f"{out_dir}/{MARKER}").collect()
    except AnalysisException:
        return None
    return min(r.value for r in rows) if rows else None


def is_committed(spark: SparkSession, out_dir: str) -> bool:
    """True when every table of ``out_dir`` was written and the marker followed."""
    return committed_attempt(spark, out_dir) is not None


def new_attempt(out_dir: str) -> tuple[str, str]:
    """``(name, path)`` of a new, unique attempt folder below ``out_dir``."""
    name = f"attempt-{uuid.uuid4().hex[:12]}"
    return name, f"{out_dir}/{name}"


def commit(spark: SparkSession, out_dir: str, attempt: str) -> None:
    """Write the marker naming ``attempt``, unless another run has committed.

    A marker folder without a name in it is what a stopped commit left; it
    doesn't count, and a later commit fills it.
    """
    if not is_committed(spark, out_dir):
        spark.createDataFrame([(attempt,)], "value string").coalesce(1) \
            .write.mode("append").text(f"{out_dir}/{MARKER}")


def publish(spark: SparkSession, root: str, version: str) -> None:
    """Make ``version`` the current one of ``root``; call it only when all its files are written.

    ``root/LATEST`` is a log that is only appended to. So the last version
    stays current until the new one is whole, and none is ever deleted.
    """
    spark.range(1).select(F.current_timestamp().alias("published_at"), F.lit(version).alias("run")) \
        .write.mode("append").parquet(f"{root}/LATEST")


def latest(spark: SparkSession, root: str) -> str:
    """The current version of ``root``."""
    return spark.read.parquet(f"{root}/LATEST").agg(F.max_by("run", F.struct("published_at", "run"))).first()[0]


def write_tables(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> None:
    """Write each table to a new attempt folder of ``out_dir``, then commit it."""
    attempt, path = new_attempt(out_dir)
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{path}/{name}.parquet")
    commit(spark, out_dir, attempt)


def output_path(spark: SparkSession, out_dir: str, name: str) -> str:
    """Location of one committed output of ``out_dir``."""
    attempt = committed_attempt(spark, out_dir)
    if attempt is None:
        raise FileNotFoundError(f"{out_dir} has no committed output")
    return f"{out_dir}/{attempt}/{name}"


def read_output(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """One table written by :func:`write_tables`."""
    return spark.read.parquet(output_path(spark, out_dir, f"{name}.parquet"))


def write_jdbc_table(df: DataFrame, url: str, name: str, properties: dict,
                     mode: str = "append", batch_size: int = 10_000) -> None:
    """Write rows to a database table over JDBC, one connection per partition."""
    df.write.option("batchsize", batch_size).jdbc(url, name, mode=mode, properties=properties)


def json_document(df: DataFrame, key: str, element) -> DataFrame:
    """One row holding ``{"<key>": [element, ...]}`` as JSON text, with the entry count.

    ``element`` is a column expression per row (a struct or a string); the
    entries are ordered by the ``_order`` column when ``df`` has one.
    """
    ordered = "_order" in df.columns
    items = df.select((F.col("_order") if ordered else F.lit(0)).alias("_o"), element.alias("e"))
    agg = items.agg(F.count(F.lit(1)).alias("entries"),
                    F.sort_array(F.collect_list(F.struct("_o", "e"))).alias("_all"))
    return agg.select("entries", F.to_json(F.struct(
        F.transform("_all", lambda x: x["e"]).alias(key))).alias("document"))
