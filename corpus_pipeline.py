"""From raw documents to packed training sequences, one saved table after each stage."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kartwheel.llm.language_id import UNKNOWN, prototypes, with_language
from kartwheel.llm.line_dedup import shared_lines_without_copies, without_shared_lines
from kartwheel.llm.near_dedup import without_near_duplicates
from kartwheel.llm.packing import packed
from kartwheel.llm.phrase_dedup import without_repeated_phrases
from kartwheel.llm.work import saved
from kartwheel.sources.tables import table_path


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language: those without any letters go, and ``lang`` is filled in where it was null.

    Without any labels to learn from, all stay.
    """
    names, table = prototypes(docs)
    if not names:
        return docs
    found = with_language(docs, names, table, carry=[F.struct("*").alias("doc")]).where(F.col("lang_pred") != UNKNOWN)
    return found.select(*[F.coalesce("doc.lang", "lang_pred").alias(x) if x == "lang" else F.col("doc")[x]
                          .alias(x) for x in docs.columns])


def own_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the lines that at least ten sources share.

    Sources are counted over one document of each group of near copies, or a
    text that many of them copied would lose all its lines.
    """
    return without_shared_lines(docs, shared=shared_lines_without_copies(docs, percent=80)).select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies: texts that share at least 80 % of their shingles."""
    return without_near_duplicates(docs, percent=80)


def own_phrases(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without phrases of 35 words that occur more than once."""
    return without_repeated_phrases(docs)


def sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' pieces with their token ids, and where each goes in sequences of 2048 tokens."""
    return packed(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), with_ids=True)


STAGES = [
    ("language identification", known_language),
    ("line de-duplication", own_lines),
    ("near-duplicate removal", distinct_documents),
    ("repeated phrase removal", own_phrases),
    ("packing", sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each reads what the last one saved."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
