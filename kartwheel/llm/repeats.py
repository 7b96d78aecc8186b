"""Remove every stretch of text that a window of fixed length repeats elsewhere.

A window is ``width`` consecutive units (bytes or words) of one text. Its
anchor is the run of ``core`` units inside it with the smallest hash, so equal
windows have equal anchors at equal places. Comparing anchors first leaves only
stretches around repeated ones; those are sent to the tasks of their anchor,
where a matcher decides which windows really recur:

1. find the anchors of every text, and count them over all texts;
2. cut the stretches around anchors that occur more than once;
3. group stretches by anchor and match their windows. An anchor with many
   stretches is dealt out over several groups, whose windows are then compared
   by their fingerprints, one per group;
4. remove the covered units from each text.

Copies of a whole text are compared once and never meet in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kartwheel.llm.groups import whole_groups
from kartwheel.llm.text_arrays import (Texts, binary_column, byte_prefix, list_column,
                                       prefix_hashes, ranges, span_hashes, text_blocks, words)
from kartwheel.llm.work import saved

GROUP = 64  # stretches of one anchor that are matched together
MATCH_BYTES = 2 << 20  # stretches are matched in lots of about this size

# (lot, width) -> a class for each window of the lot, the same for equal windows only.
Matcher = Callable[["Lot", int], np.ndarray]


@dataclass(frozen=True)
class Units:
    """A block of texts cut into units."""

    prefix: np.ndarray  # prefix hashes over the units
    bounds: np.ndarray  # each text's range of units
    start: np.ndarray | None  # each unit's bounds in the bytes, None if units are bytes
    end: np.ndarray | None


def units_of(texts: Texts, by_word: bool) -> Units:
    if by_word:
        found = words(texts)
        return Units(prefix_hashes(found.hashes), found.bounds, found.start, found.end)
    return Units(byte_prefix(texts.data), texts.bounds, None, None)


@dataclass(frozen=True)
class Lot:
    """Stretches that are matched together, with the windows that start in them."""

    units: Units
    texts: Texts
    starts: np.ndarray  # first unit of each window


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    rows = padded.reshape(-1, width)
    left = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    right = np.minimum.accumulate(rows, axis=1).ravel()
    return np.minimum(left[:n], right[width - 1:width - 1 + n])


def anchors(units: Units, width: int, core: int) -> tuple[np.ndarray, ...]:
    """Anchor hash, first window, number of windows and text, for each run of windows."""
    total = int(units.bounds[-1])
    none = np.zeros(0, np.int64)
    if total < width:
        return none.astype(np.uint64), none, none, none
    at = np.arange(total - core + 1)
    hashes = span_hashes(units.prefix, at, at + core)
    low = np.uint64(0xFFFFFFFF)
    best = _window_minima((hashes & ~low) | at.astype(np.uint64), width - core + 1)
    place = (best & low).astype(np.int64)
    owner = np.repeat(np.arange(len(units.bounds) - 1), np.diff(units.bounds))[:len(place)]
    inside = np.arange(len(place)) + width <= units.bounds[1:][owner]
    first = inside.copy()
    first[1:] &= ~inside[:-1] | (place[1:] != place[:-1]) | (owner[1:] != owner[:-1])
    heads = np.flatnonzero(first)
    run = np.add.reduceat(inside, heads) if len(heads) else none
    return hashes[place[heads]], heads, run.astype(np.int64), owner[heads]


def _find(width: int, core: int, by_word: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_blocks(batch.column("text")):
                units = units_of(texts, by_word)
                anchor, first, n, owner = anchors(units, width, core)
                counts = np.bincount(owner, minlength=len(texts))
                rows = slice(texts.first_row, texts.first_row + len(texts))
                first = first - units.bounds[owner]
                yield pa.RecordBatch.from_arrays([
                    batch.column("key")[rows], pa.array(np.diff(units.bounds)),
                    list_column(anchor.view(np.int64), counts, pa.int64()),
                    list_column(first.astype(np.int32), counts, pa.int32()),
                    list_column(n.astype(np.int32), counts, pa.int32())],
                    ["key", "units", "anchor", "first", "n"])
    return run


def _cut(width: int, by_word: bool):
    """Cut the stretch of text around each wanted anchor."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = batch.column("marks")
            for texts in text_blocks(batch.column("text")):
                own = marks[texts.first_row:texts.first_row + len(texts)]
                flat = own.flatten()
                owner = np.repeat(np.arange(len(texts)), own.value_lengths().to_numpy())
                first, n = (flat.field(x).to_numpy().astype(np.int64) for x in ("first", "n"))
                units = units_of(texts, by_word)
                begin = units.bounds[owner] + first
                last = begin + n + width - 1  # behind the last unit of the last window
                if by_word:
                    begin, last = units.start[begin], units.end[last - 1]
                size = last - begin
                keys = batch.column("key").to_numpy()[texts.first_row:][owner]
                yield pa.RecordBatch.from_arrays([
                    flat.field("anchor"), flat.field("deals"), pa.array(keys),
                    flat.field("first"), flat.field("n"),
                    binary_column(texts.data[ranges(begin, size)],
                                  np.concatenate([[0], np.cumsum(size)]))],
                    ["anchor", "deals", "key", "first", "n", "stretch"])
    return run


def _match(width: int, by_word: bool, matcher: Matcher):
    """Runs of recurring windows, and a fingerprint for each window still in question."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["anchor", "deal"], MATCH_BYTES):
            stretch = pa.concat_arrays(table["stretch"].chunks)
            deals, key, first, n = (table[x].to_numpy().astype(np.int64)
                                    for x in ("deals", "key", "first", "n"))
            texts = next(text_blocks(stretch, 1 << 62))
            units = units_of(texts, by_word)
            starts = ranges(units.bounds[:-1], n)
            kind = matcher(Lot(units, texts, starts), width)
            owner = np.repeat(np.arange(len(n)), n)
            place = first[owner] + starts - units.bounds[owner]
            again = np.bincount(kind)[kind] > 1
            head = again.copy()
            head[1:] &= ~again[:-1] | (owner[1:] != owner[:-1])
            heads = np.flatnonzero(head)
            length = np.add.reduceat(again, heads) if len(heads) else heads
            # Of an anchor that was dealt out: each single window, and one window of each class.
            shown = np.zeros(len(kind), dtype=bool)
            shown[np.unique(kind, return_index=True)[1]] = True
            open_ = np.flatnonzero(shown & (deals[owner] > 1))
            prints = span_hashes(units.prefix, starts[open_], starts[open_] + width)
            at = np.concatenate([heads, open_])
            yield pa.RecordBatch.from_arrays([
                pa.array(key[owner[at]]), pa.array(place[at].astype(np.int32)),
                pa.array(np.concatenate([length, np.ones(len(open_), np.int64)]).astype(np.int32)),
                pa.array(np.concatenate([np.zeros(len(heads), np.int64), prints.view(np.int64)]),
                         mask=np.arange(len(at)) < len(heads))], ["key", "first", "n", "print"])
    return run


def _remove(width: int, by_word: bool):
    """Cut the covered units out of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_blocks(batch.column("text")):
                own = batch.column("runs")[texts.first_row:texts.first_row + len(texts)]
                flat = own.flatten()
                owner = np.repeat(np.arange(len(texts)), own.value_lengths().to_numpy())
                first, n = (flat.field(x).to_numpy().astype(np.int64) for x in ("first", "n"))
                units = units_of(texts, by_word)
                change = np.zeros(int(units.bounds[-1]) + 1, np.int64)
                begin = units.bounds[owner] + first
                np.add.at(change, begin, 1)
                np.add.at(change, begin + n + width - 1, -1)
                gone = np.cumsum(change[:-1]) > 0
                head = gone.copy()
                head[1:] &= ~gone[:-1]
                opening = units.bounds[:-1][np.diff(units.bounds) > 0]
                head[opening] = gone[opening]
                if by_word:  # a word goes with the white space behind it
                    until = np.append(units.start[1:], len(texts.data))
                    last = units.bounds[1:][np.diff(units.bounds) > 0] - 1
                    until[last] = texts.bounds[1:][np.diff(units.bounds) > 0]
                    drop = np.zeros(len(texts.data), dtype=bool)
                    drop[ranges(units.start[gone], (until - units.start)[gone])] = True
                else:
                    drop = gone
                left = np.concatenate([[0], np.cumsum(~drop)])[texts.bounds]
                sums = [np.diff(np.concatenate([[0], np.cumsum(x)])[units.bounds])
                        for x in (gone, head)]
                yield pa.RecordBatch.from_arrays([
                    batch.column("key")[texts.first_row:texts.first_row + len(texts)],
                    pa.array(sums[0]), pa.array(sums[1]),
                    binary_column(texts.data[~drop], left)],
                    ["key", "n_removed", "n_spans", "kept"])
    return run


def text_key(text: Column) -> Column:
    """Identifies a text in the tables here; a null text counts as empty."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def repeats(docs: DataFrame, width: int, core: int, by_word: bool, matcher: Matcher) -> DataFrame:
    """What to remove: ``key, n_removed, n_spans, kept`` for each text that loses something.

    Only the column ``text`` of ``docs`` is read. ``key`` is the text's
    :func:`text_key`; ``kept`` holds the bytes that stay. ``width`` and
    ``core`` count units; a smaller core finds anchors at fewer places.
    """
    keyed = docs.select(text_key(F.col("text")).alias("key"),
                        F.coalesce("text", F.lit("")).alias("text"))
    found = saved(keyed.mapInArrow(_find(width, core, by_word), (
        "key long, units long, anchor array<long>, first array<int>, n array<int>")), "anchors")
    marks = found.select("key", F.explode(F.arrays_zip("anchor", "first", "n")).alias("m")) \
        .select("key", "m.*")
    # An anchor counts if it is in two different texts, or at two places of one.
    repeated = saved(marks.groupBy("anchor").agg(
        F.min("key").alias("k0"), F.max("key").alias("k1"), F.min("first").alias("f0"),
        F.max("first").alias("f1"), F.count(F.lit(1)).alias("n_marks"))
        .where("k0 <> k1 or f0 <> f1")
        .select("anchor", F.ceil(F.col("n_marks") / GROUP).cast("int").alias("deals")), "repeated")
    wanted = (marks.join(repeated, "anchor").groupBy("key")
              .agg(F.collect_set(F.struct("anchor", "first", "n", "deals")).alias("marks")))
    texts = saved(keyed.groupBy("key").agg(F.first("text").alias("text")).join(wanted, "key"),
                  "candidates")
    stretches = (texts.mapInArrow(_cut(width, by_word), (
        "anchor long, deals int, key long, first int, n int, stretch binary"))
        .withColumn("deal", F.pmod(F.xxhash64("key", "first"), F.col("deals")).cast("int")))
    matched = saved(
        stretches.repartition("anchor", "deal").sortWithinPartitions("anchor", "deal")
        .mapInArrow(_match(width, by_word, matcher), "key long, first int, n int, print long"),
        "runs")
    shown = matched.where("print is not null")
    several = shown.groupBy("print").agg(F.count(F.lit(1)).alias("groups")).where("groups > 1")
    across = shown.join(several, "print", "left_semi").select("key", "first", "n")
    runs = (matched.where("print is null").select("key", "first", "n").union(across)
            .groupBy("key").agg(F.collect_list(F.struct("first", "n")).alias("runs")))
    # A text that has a copy repeats as a whole, if it is long enough for a window.
    whole = (found.where(F.col("units") >= width).groupBy("key")
             .agg(F.count(F.lit(1)).alias("copies"), F.first("units").alias("units"))
             .where("copies > 1")
             .select("key", F.col("units").alias("n_removed"), F.lit(1).cast("long").alias("n_spans"),
                     F.lit(b"").alias("kept")))
    partly = (texts.select("key", "text").join(runs, "key").join(whole, "key", "left_anti")
              .mapInArrow(_remove(width, by_word),
                          "key long, n_removed long, n_spans long, kept binary"))
    return saved(partly.union(whole), "removals")
