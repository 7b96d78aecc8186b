"""Remove byte strings that occur more than once, by sorting suffixes.

Suffixes around repeated anchors (see :mod:`kartwheel.llm.repeats`) are put in
order deep-shallow: a multikey quicksort on eight-byte characters up to a
shallow depth, then blind tries for groups that still share a long prefix. A
trie is built in bulk: all suffixes of a group are compared with one of them,
and those that leave its path are regrouped by where and with what they leave.
Suffixes that agree over the whole window length are equal windows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kartwheel.llm.repeats import Lot, repeats, text_key
from kartwheel.sources.tables import table_path

SHALLOW = 4  # characters of eight bytes that the quicksort looks at


def _split(group: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order by (group, keys) and a dense number of each combination in it."""
    order = np.lexsort((*keys[::-1], group))
    fresh = np.zeros(len(order), dtype=bool)
    for x in (group, *keys):
        x = x[order]
        fresh[1:] |= x[1:] != x[:-1]
    return order, np.cumsum(fresh)


def equal_suffixes(data: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """A class for each suffix, equal for those that agree in their first ``width`` bytes."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    chars = np.ndarray(len(data) + 1, dtype="<u8", buffer=padded, strides=(1,))
    steps = np.minimum(np.arange(0, width, 8), width - 8)  # the last character may overlap

    def char(at: np.ndarray, depth: np.ndarray | int) -> np.ndarray:
        return chars[at + steps[depth]].byteswap()

    kind = np.zeros(len(starts), dtype=np.int64)
    used = 0
    active = np.arange(len(starts))
    for depth in range(min(SHALLOW, len(steps))):
        order, rank = _split(kind[active], char(starts[active], depth))
        active = active[order]
        kind[active] = rank + used
        used += len(active)
        active = active[np.bincount(rank)[rank] > 1]
    depths = np.full(len(active), min(SHALLOW, len(steps)))
    while len(active):
        head = np.ones(len(active), dtype=bool)
        head[1:] = kind[active[1:]] != kind[active[:-1]]
        path = starts[active[np.flatnonzero(head)[np.cumsum(head) - 1]]]
        own = starts[active]
        going = np.flatnonzero(depths < len(steps))
        left = []
        while len(going):
            same = char(own[going], depths[going]) == char(path[going], depths[going])
            left.append(going[~same])
            going = going[same]
            depths[going] += 1
            going = going[depths[going] < len(steps)]
        left = np.concatenate(left) if left else going
        order, rank = _split(kind[active[left]], depths[left], char(own[left], depths[left]))
        left = left[order]
        kind[active[left]] = rank + used
        used += len(left)
        left = left[np.bincount(rank)[rank] > 1] if len(left) else left
        active, depths = active[left], depths[left] + 1
    return np.unique(kind, return_inverse=True)[1]


def _sorted_windows(lot: Lot, width: int) -> np.ndarray:
    return equal_suffixes(lot.texts.data, lot.starts, width)


def repeated_strings(docs: DataFrame, width: int = 400) -> DataFrame:
    """``key, n_removed, n_spans, kept`` for texts of ``docs`` with repeated strings.

    Removed is every byte inside a string of ``width`` bytes (at least 128)
    that also starts anywhere else in ``docs``, in the same text or another;
    strings never cross texts. Texts without one have no row. Copies of a
    text lose all of it, if it is at least ``width`` bytes long.
    """
    return repeats(docs, width, max(8, width * 8 // 25), False, _sorted_windows)


def substring_dedup_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document occurs elsewhere in strings of 400 bytes, and a digest of the rest."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    text = F.coalesce("text", F.lit(""))
    digests = docs.select("doc_id", text_key(F.col("text")).alias("key"),
                          F.octet_length(text).cast("long").alias("n_bytes"),
                          F.sha2(text.cast("binary"), 256).alias("whole"))
    cut = repeated_strings(docs).select("key", "n_removed", "n_spans",
                                        F.sha2("kept", 256).alias("rest"))
    return digests.join(cut, "key", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).alias("n_spans"),
        F.coalesce("rest", "whole").alias("kept_sha256"))
