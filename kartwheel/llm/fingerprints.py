"""Document fingerprints from terms of middling rarity, with randomised lexicon subsets.

The lexicon holds the terms that occur in a given share of all documents: rare
slips and common words say little about what a text is. A fingerprint hashes a
text's distinct lexicon terms, once all of them and once for each of many
random subsets of the lexicon. A small edit changes only the hashes of subsets
that hold a changed term. Subsets come in several densities, so that texts of
any length have some in which they have a term or two.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kartwheel.llm.text_arrays import Texts, mix, text_blocks, words
from kartwheel.sources.tables import table_path

RAREST, COMMONEST = 0.0005, 0.02  # shares of documents that a lexicon term may occur in
SUBSETS, DENSITIES = 24, 7  # subsets of each density; each density is a quarter of the last
COMPARED = 12  # subsets that a comparison rests on, if so many have a term of either text
LOWEST = -(1 << 63)


def _terms(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed terms of each text, sorted, and the text of each."""
    found = words(texts, fold=True)
    owner = np.repeat(np.arange(len(texts)), found.counts)
    order = np.lexsort((found.hashes, owner))
    owner, terms = owner[order], found.hashes[order]
    fresh = np.ones(len(terms), dtype=bool)
    fresh[1:] = (owner[1:] != owner[:-1]) | (terms[1:] != terms[:-1])
    return terms[fresh], owner[fresh]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [_terms(texts)[0] for texts in text_blocks(batch.column("text"))]
        terms, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(n)], ["term", "n"])


def lexicon(docs: DataFrame, rarest: float = RAREST, commonest: float = COMMONEST) -> np.ndarray:
    """Hashes of the terms that occur in between ``rarest`` and ``commonest`` of all ``docs``.

    It has at most (mean number of distinct terms of a text) / ``rarest``
    entries however many documents there are, so every task can hold it.
    """
    total = docs.count()
    band = (docs.select("text").mapInArrow(_count, "term long, n long")
            .groupBy("term").agg(F.sum("n").alias("n"))
            .where(F.col("n").between(max(2, rarest * total), max(2, commonest * total))))
    return np.sort(band.select("term").toPandas()["term"].to_numpy(np.int64).view(np.uint64))


def fingerprints(texts: Texts, known: np.ndarray) -> np.ndarray:
    """A row of one-byte subset hashes for each text (0: no term), sparsest subsets first.

    The last eight bytes hash all terms together. A text without lexicon terms
    is described by all its terms.
    """
    terms, owner = _terms(texts)
    if len(known):
        kept = known[np.minimum(np.searchsorted(known, terms), len(known) - 1)] == terms
        kept |= np.bincount(owner[kept], minlength=len(texts))[owner] == 0
        terms, owner = terms[kept], owner[kept]
    bounds = np.arange(len(texts) + 1)

    def hashed(values: np.ndarray, own: np.ndarray) -> np.ndarray:
        at = np.searchsorted(own, bounds)
        total = np.concatenate([[np.uint64(0)], np.cumsum(values, dtype=np.uint64)])[at]
        return np.where(np.diff(at) > 0, mix(total[1:] - total[:-1]), np.uint64(0))

    out = np.zeros((len(texts), DENSITIES, SUBSETS), dtype=np.uint8)
    for i in range(SUBSETS):
        draw, own = mix(terms, i + 1), owner
        for density in range(DENSITIES):
            value = hashed(mix(draw, 99), own)
            out[:, DENSITIES - 1 - density, i] = np.where(value > 0, value % np.uint64(255) + np.uint64(1), 0)
            inside = draw < np.uint64(1 << (62 - 2 * density))
            draw, own = draw[inside], own[inside]
    everything = hashed(mix(terms, 98), owner).view(np.uint8).reshape(-1, 8)
    return np.concatenate([out.reshape(len(texts), -1), everything], axis=1)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How alike fingerprints are, row by row: 0 (unrelated) to 1 (the same terms).

    The share of equal hashes among the sparsest subsets that have a term of
    either text.
    """
    x, y = a[:, :-8], b[:, :-8]
    some = (x > 0) | (y > 0)
    some &= np.cumsum(some, axis=1) <= COMPARED
    n = some.sum(axis=1)
    alike = ((x == y) & some).sum(axis=1) / np.maximum(n, 1)
    return np.where((a == b).all(axis=1), 1.0, np.minimum(alike, 1.0))


def _deal(starts: np.ndarray):
    """Deal rows into runs of falling ids; each run also gets the first row of the next run."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("at").to_numpy()
            part = len(starts) - np.searchsorted(starts, ids, side="left") - 1
            part = np.maximum(part, 0)
            first = np.flatnonzero(starts[len(starts) - 1 - part] == ids)
            rows = np.concatenate([np.arange(len(ids)), first])
            parts = np.concatenate([part, (part[first] - 1) % len(starts)])
            out = batch.take(pa.array(rows))
            yield pa.RecordBatch.from_arrays(
                [*out.columns, pa.array(parts.astype(np.int32)), pa.array(np.arange(len(rows)) >= len(ids))],
                [*out.schema.names, "part", "beyond"])
    return run


def _compare(known: np.ndarray):
    """Fingerprint each text, the text after it, and the text with its end replaced."""
    def described(rows: list[tuple]) -> pa.RecordBatch | None:
        own = [i for i in range(len(rows) - 1) if not rows[i][3]]
        if not own:
            return None
        texts = [row[1] for row in rows]
        edited = [texts[i][:len(texts[i]) - len(texts[i]) // 3] + texts[i + 1][:len(texts[i]) // 3]
                  for i in own]
        prints = np.concatenate([fingerprints(x, known) for x in text_blocks(
            pa.array(texts + edited, pa.large_string()))])
        changed = prints[len(texts):]
        prints, after = prints[own], prints[[i + 1 for i in own]]
        return pa.RecordBatch.from_arrays([
            pa.array([rows[i][0] for i in own], pa.int64()),
            pa.array([len(texts[i]) for i in own], pa.int64()),
            pa.array([hashlib.sha256(x.encode()).hexdigest() for x in edited]),
            pa.array([x.tobytes().hex() for x in prints]), pa.array([x.tobytes().hex() for x in changed]),
            pa.array(likeness(prints, changed)), pa.array(likeness(prints, after))],
            ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited",
             "near_next"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in batches:
            columns = [batch.column(x) for x in ("doc_id", "text", "part", "beyond")]
            for low in range(0, len(batch), 512):
                held += zip(*(x.slice(low, 512).to_pylist() for x in columns))
                if out := described(held):
                    yield out
                held = held[-1:]
    return run


def fingerprint_pairs(docs: DataFrame, known: np.ndarray) -> DataFrame:
    """Each text's fingerprint, and how it compares with an edited text and the next text.

    The next document is the one with the next smaller ``doc_id`` (nulls last,
    equal ids by text); after the last comes the first. In the edited text the
    last third of the code points is replaced by as many (or all) from the
    start of the next document. A null text is empty.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
                       F.coalesce(F.col("doc_id").cast("long"), F.lit(LOWEST)).alias("at"))
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [(i + 1) / parts for i in range(parts)]
    # One id for each run of rows, taken from the data, with the largest of all at the end.
    ends = rows.agg(F.percentile_approx("at", shares, 100 * parts).alias("ends"), F.max("at").alias("top")).first()
    starts = np.unique([*(ends.ends or []), ends.top if ends.top is not None else 0]).astype(np.int64)
    dealt = rows.mapInArrow(_deal(starts), "doc_id long, text string, at long, part int, beyond boolean")
    order = ["part", "beyond", F.desc("at"), "text"]
    return dealt.repartition("part").sortWithinPartitions(*order).mapInArrow(_compare(known), (
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
        "edited_fingerprint string, near_edited double, near_next double"))


def fingerprint_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how well they hold against edits and tell texts apart."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return fingerprint_pairs(docs, lexicon(docs))
