"""Remove word sequences that occur more than once, by Aho-Corasick automata.

Stretches around repeated anchors (see :mod:`kartwheel.llm.repeats`) go to the
task of their anchor. There, phrases that recur are confirmed by their counts
and compiled into an automaton for that share of the anchors, and the text
stretches stream through it, which finds every occurrence. A phrase enters the
automaton as a few characters that each stand for several words.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kartwheel.llm.repeats import Lot, repeats, text_key
from kartwheel.llm.text_arrays import span_hashes
from kartwheel.sources.tables import table_path


def _as_text(ids: np.ndarray) -> str:
    """One character for each id; code points of surrogates are left out."""
    points = ids.astype(np.uint32) + 1
    points[points >= 0xD800] += 0x800
    return points.tobytes().decode("utf-32-le")


def _located_phrases(lot: Lot, width: int) -> np.ndarray:
    """A class for each window: its phrase if that recurs in the lot, else one of its own."""
    prefix, total = lot.units.prefix, int(lot.units.bounds[-1])
    kind = np.arange(total) + len(lot.starts)
    block = next(n for n in (5, 4, 3, 2, 1) if width % n == 0)
    at = np.arange(total - block + 1)
    ids = np.unique(span_hashes(prefix, at, at + block), return_inverse=True)[1]
    hashes = span_hashes(prefix, lot.starts, lot.starts + width)
    _, first, count = np.unique(hashes, return_index=True, return_counts=True)
    phrases = lot.starts[first[count > 1]]
    if len(phrases):
        length = width // block
        text = _as_text(ids[phrases[:, None] + block * np.arange(length)].ravel())
        automaton = ahocorasick.Automaton()
        for i in range(len(phrases)):
            automaton.add_word(text[i * length:(i + 1) * length], i)
        automaton.make_automaton()
        for shift in range(block):
            hits = np.array(list(automaton.iter(_as_text(ids[shift::block]))),
                            dtype=np.int64).reshape(-1, 2)
            kind[(hits[:, 0] - length + 1) * block + shift] = hits[:, 1]
    return np.unique(kind[lot.starts], return_inverse=True)[1]


def repeated_phrases(docs: DataFrame, width: int = 35) -> DataFrame:
    """``key, n_removed, n_spans, kept`` for texts of ``docs`` with repeated phrases.

    Removed is every word inside a sequence of ``width`` words that also
    starts anywhere else in ``docs``, in the same text or another. Words are
    separated by ASCII white space and compared unchanged. ``kept`` is the
    text without those words and the white space behind them. Texts without
    repeated phrases have no row.
    """
    return repeats(docs, width, max(1, width // 4), True, _located_phrases)


def without_repeated_phrases(docs: DataFrame, width: int = 35) -> DataFrame:
    """``docs`` with repeated phrases cut out of ``text``; all other columns and rows stay."""
    cut = repeated_phrases(docs, width).select("key", F.col("kept").cast("string").alias("kept"))
    rows = docs.select(F.struct("*").alias("row"), text_key(F.col("text")).alias("key"))
    text = F.coalesce("kept", "row.text").alias("text")
    return rows.join(cut, "key", "left").select(
        *[text if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def phrase_dedup_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document recur in 35-word phrases, and a digest of the others."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    white = r"[\x20\x09-\x0D]+"

    def words_of(text: F.Column) -> F.Column:
        return F.trim(F.regexp_replace(text, white, " "))

    spaced = words_of(F.coalesce("text", F.lit("")))
    digests = docs.select("doc_id", text_key(F.col("text")).alias("key"), spaced.alias("spaced")) \
        .select("doc_id", "key", F.sha2(F.col("spaced").cast("binary"), 256).alias("whole"),
                F.when(F.col("spaced") == "", 0).otherwise(
                    F.length("spaced") - F.length(F.replace("spaced", F.lit(" "), F.lit(""))) + 1)
                .cast("long").alias("n_words"))
    cut = repeated_phrases(docs).select(
        "key", "n_removed",
        F.sha2(words_of(F.col("kept").cast("string")).cast("binary"), 256).alias("rest"))
    return digests.join(cut, "key", "left").select(
        "doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("rest", "whole").alias("kept_sha256"))
