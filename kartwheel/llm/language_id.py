"""Language identification with hyperdimensional letter profiles.

Each letter has a fixed random vector of +1 and -1. A sequence of three
letters is bound into one vector: the letters' vectors, permuted by their
place, multiplied with each other. A text's profile bundles (adds) the vectors
of its letter sequences, a language's prototype those of its labelled texts.
A text gets the language whose prototype has the largest cosine with its profile.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kartwheel.llm.text_arrays import TaskCache, Texts, text_blocks
from kartwheel.sources.tables import table_path

DIMENSIONS = 512
LETTERS = 64  # a-z, 37 classes of other letters, and 0 for what separates words
UNKNOWN = "und"

_TABLES = TaskCache()


def _letter_table() -> np.ndarray:
    """The letter number of each code point, ignoring case."""
    if "letters" not in _TABLES:
        table = np.zeros(0x110000, dtype=np.uint8)
        for point in range(0x30000):
            if (char := chr(point)).isalpha():
                low = ord(char.lower()[0])
                table[point] = low - 96 if 97 <= low <= 122 else 27 + low % 37
        _TABLES["letters"] = table
    return _TABLES["letters"]


def _grams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Each letter sequence of a block and the text it is in; other characters count once in a row."""
    points = np.frombuffer(texts.data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), "<u4")
    first_bytes = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])
    owner = np.repeat(np.arange(len(texts)), np.diff(first_bytes[texts.bounds]))
    letter = _letter_table()[points]
    keep = letter > 0
    keep[1:] |= letter[:-1] > 0
    letter, owner = letter[keep].astype(np.int32), owner[keep]
    if not len(letter):
        return letter, owner
    # A separator stands before and after each text.
    new = np.flatnonzero(owner[1:] != owner[:-1]) + 1
    letter = np.concatenate([[0], np.insert(letter, new, 0), [0]]).astype(np.int32)
    owner = np.concatenate([owner[:1], np.insert(owner, new, owner[new]), owner[-1:]])
    gram = (letter[:-2] * LETTERS + letter[1:-1]) * LETTERS + letter[2:]
    inside = letter[1:-1] > 0
    return gram[inside], owner[1:-1][inside]


def _bundles(gram: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """The profile of each of ``n`` owners; whole numbers."""
    letters = np.random.default_rng(11).choice(np.array([-1, 1], np.float32), (LETTERS, DIMENSIONS))
    present = np.zeros(LETTERS ** 3, dtype=bool)
    present[gram] = True
    used = np.flatnonzero(present)
    column = np.cumsum(present) - 1
    a, b, c = used // LETTERS ** 2, used // LETTERS % LETTERS, used % LETTERS
    bound = np.roll(letters, 2, axis=1)[a] * np.roll(letters, 1, axis=1)[b] * letters[c]
    out = np.zeros((n, DIMENSIONS))
    step = max(1, (8 << 20) // max(1, len(used)))
    order = np.searchsorted(owner, np.arange(0, n + step, step))
    for i, low in enumerate(range(0, n, step)):
        part = slice(order[i], order[i + 1])
        rows = min(step, n - low)
        counts = np.bincount((owner[part] - low) * len(used) + column[gram[part]],
                             minlength=rows * len(used)).reshape(rows, -1)
        out[low:low + rows] = counts.astype(np.float32) @ bound
    return out


def _learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of profiles for each language and dimension of a task."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        kinds = batch.column("lang").dictionary_encode()
        number = kinds.indices.to_numpy()
        for texts in text_blocks(batch.column("text")):
            gram, owner = _grams(texts)
            lang = number[texts.first_row:][owner]
            order = np.argsort(lang, kind="stable")
            found = _bundles(gram[order], lang[order], len(kinds.dictionary))
            for name, bundle in zip(kinds.dictionary.to_pylist(), found):
                sums[name] = sums.get(name, 0) + bundle
    for name, total in sums.items():
        yield pa.RecordBatch.from_arrays([
            pa.array([name] * DIMENSIONS), pa.array(np.arange(DIMENSIONS, dtype=np.int32)),
            pa.array(total.round().astype(np.int64))], ["lang", "dimension", "total"])


def prototypes(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages in ``lang`` and their prototypes, each of length 1.

    Reads ``text`` and ``lang``; rows without a language are ignored. What
    comes to the driver is one vector for each language.
    """
    sums = (labelled.where(F.col("lang").isNotNull()).select("text", "lang")
            .mapInArrow(_learn, "lang string, dimension int, total long")
            .groupBy("lang", "dimension").agg(F.sum("total").alias("total")).collect())
    names = sorted({r.lang for r in sums})
    at = {name: i for i, name in enumerate(names)}
    table = np.zeros((len(names), DIMENSIONS))
    for r in sums:
        table[at[r.lang], r.dimension] = r.total
    length = np.linalg.norm(table, axis=1, keepdims=True)
    return [x for x, n in zip(names, length) if n > 0], (table / np.maximum(length, 1e-9))[length[:, 0] > 0]


def _predict(names: list[str], table: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_blocks(batch.column("text")):
                profile = _bundles(*_grams(texts), len(texts))
                length = np.linalg.norm(profile, axis=1)
                known = (length > 0) & (len(names) > 0)
                cosine = (profile / np.maximum(length, 1e-9)[:, None]) @ table.T \
                    if names else np.zeros((len(texts), 1))
                best = cosine.argmax(axis=1)
                score = np.where(known, cosine.max(axis=1).clip(0, 1), 0.0)
                yield pa.RecordBatch.from_arrays([
                    batch.column("row")[texts.first_row:texts.first_row + len(texts)],
                    pa.array([names[i] if ok else UNKNOWN for i, ok in zip(best, known)], pa.string()),
                    pa.array(score)], ["row", "lang_pred", "score"])
    return run


def with_language(docs: DataFrame, names: list[str], table: np.ndarray,
                  carry: list[Column | str]) -> DataFrame:
    """``carry`` columns of ``docs`` with ``lang_pred`` and ``score`` (0 to 1) of ``text``.

    A text without letters (or null) is ``und`` with score 0. Only ``text`` is
    looked at; ``names`` and ``table`` come from :func:`prototypes`.
    """
    rows = docs.select("text", F.struct(*carry).alias("row"))
    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(_predict(names, table), f"row {kind}, lang_pred string, score double") \
        .select("row.*", "lang_pred", "score")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning: a fixed quarter of ids."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def language_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learnt from the labels of three quarters of them."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    names, table = prototypes(docs.where(~held_out(F.col("doc_id"))))
    return with_language(docs, names, table,
                         ["doc_id", held_out(F.col("doc_id")).alias("held_out")])
