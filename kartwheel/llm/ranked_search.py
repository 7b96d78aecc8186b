"""Rank all documents for each of many texts by the terms that they share.

Queries ("items") and documents are both put into trees whose nodes hold, for
each term, the largest value below them. The product of two nodes' values is
then a bound on the score of every pair below them. A pair of nodes goes when
the bound is under the weakest score that any of the node's items still lists;
what is left at the leaves is scored exactly. So no result is lost, and most
pairs are never looked at.

Scores are whole numbers below 2**53, which doubles hold exactly; that is what
lets matrix products compute them.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from kartwheel.llm.work import saved
from kartwheel.sources.tables import table_path

ITEMS, TERMS = 512, 16_384  # queries answered by one pass over the documents, and their different terms
LOT = 4096  # documents in one tree
LEAF, FANOUT = 32, 8
OPENING = 20_000  # about so many documents are ranked first, for scores to start from
LIMIT = 2 ** 53

# Letters, digits and everything beyond ASCII belong to terms; the rest separates them.
_TERMS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in order, with only A-Z lower-cased."""
    return (text or b"").translate(_TERMS).split()


def _vectors(docs: DataFrame, places: dict[bytes, int]) -> DataFrame:
    """``doc_id, n, terms, counts``: each document's length, and which of the known terms it has how often."""
    known = places.keys()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found = terms_of(text.as_py())  # one at a time, as a batch can hold very long texts
                counts = Counter(found)
                shared = sorted((places[x], counts[x]) for x in known & counts.keys())
                rows.append((len(found), [x for x, _ in shared], [x for _, x in shared]))
            n, terms, counts = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                 pa.array(counts, pa.list_(pa.int64()))], ["doc_id", "n", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")) \
        .mapInArrow(count, "doc_id long, n long, terms array<int>, counts array<long>")


def _levels(values: np.ndarray) -> list[np.ndarray]:
    """The maxima of neighbouring rows, from the root of a tree down to ``values``."""
    levels = [values]
    while len(levels[0]) > 1:
        levels.insert(0, np.maximum.reduceat(levels[0], np.arange(0, len(levels[0]), FANOUT), axis=0))
    return levels


class Items:
    """A tree over the weight vectors of a block of items."""

    def __init__(self, weights: list[dict[int, int]], n_terms: int):
        # Neighbours share their heaviest terms, which keeps the maxima low.
        self.order = sorted(range(len(weights)), key=lambda i: sorted(
            ((-w, t) for t, w in weights[i].items()))[:3])
        self.weights = np.zeros((len(weights), n_terms))
        for row, i in enumerate(self.order):
            self.weights[row, list(weights[i])] = list(weights[i].values())
        self.starts = np.arange(0, len(weights), FANOUT)
        self.levels = _levels(np.maximum.reduceat(self.weights, self.starts, axis=0))

    def weakest(self, floors: np.ndarray) -> list[np.ndarray]:
        """For each node, the lowest of its items' ``floors``."""
        levels = [np.minimum.reduceat(floors, self.starts)]
        while len(levels[0]) > 1:
            levels.insert(0, np.minimum.reduceat(levels[0], np.arange(0, len(levels[0]), FANOUT)))
        return levels


def _below(nodes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The children of each node among ``size`` of the next level, and which node they belong to."""
    child = nodes[:, None] * FANOUT + np.arange(FANOUT)
    parent, at = np.nonzero(child < size)
    return child[parent, at], parent


class Search:
    """The best documents of each item among those seen so far in one task."""

    def __init__(self, items: Items, top: int, floors: np.ndarray):
        self.items, self.top, self.floors = items, top, floors.copy()
        self.best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in floors]

    def add(self, ids: np.ndarray, owner: np.ndarray, term: np.ndarray, value: np.ndarray) -> None:
        """Rank documents ``ids``; document ``owner[i]`` has ``value[i]`` for ``term[i]``."""
        items = self.items
        # Documents with the same strongest term are put next to each other.
        weight = value * items.levels[0][0][term]
        strongest = np.full(len(ids), -1)
        by_weight = np.argsort(weight, kind="stable")
        strongest[owner[by_weight]] = term[by_weight]
        order = np.lexsort((np.bincount(owner, weight, len(ids)), strongest))
        place = np.empty(len(ids), np.int64)
        place[order] = np.arange(len(ids))
        ids, owner = ids[order], place[owner]
        at = np.argsort(owner, kind="stable")
        owner, term, value = owner[at], term[at], value[at]
        leaves = np.zeros((-(-len(ids) // LEAF), items.weights.shape[1]))
        np.maximum.at(leaves, (owner // LEAF, term), value)
        tree = _levels(leaves)
        weakest = items.weakest(self.floors)
        pairs = np.zeros((1, 2), np.int64)  # of a document node and an item node
        for depth in range(max(len(tree), len(items.levels))):
            own, other = min(depth, len(tree) - 1), min(depth, len(items.levels) - 1)
            if depth:
                if own == depth:
                    child, parent = _below(pairs[:, 0], len(tree[own]))
                    pairs = np.stack([child, pairs[parent, 1]], axis=1)
                if other == depth:
                    child, parent = _below(pairs[:, 1], len(items.levels[other]))
                    pairs = np.stack([pairs[parent, 0], child], axis=1)
            left, row = np.unique(pairs[:, 0], return_inverse=True)
            bounds = tree[own][left] @ items.levels[other].T
            floor = np.maximum(weakest[other], 1)
            pairs = pairs[bounds[row, pairs[:, 1]] >= floor[pairs[:, 1]]]
        ends = np.searchsorted(owner, np.arange(0, len(ids) + LEAF, LEAF))
        pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
        for leaf, group in zip(*_runs(pairs)):
            first, last = ends[leaf], ends[leaf + 1]
            dense = np.zeros((min(LEAF, len(ids) - leaf * LEAF), items.weights.shape[1]))
            dense[owner[first:last] - leaf * LEAF, term[first:last]] = value[first:last]
            rows = (group[:, None] * FANOUT + np.arange(FANOUT)).ravel()
            rows = rows[rows < len(items.weights)]
            used = np.unique(term[first:last])
            scores = dense[:, used] @ items.weights[np.ix_(rows, used)].T
            if scores.size and scores.max() >= LIMIT:
                raise OverflowError("a score has more digits than a double holds")
            for i in np.flatnonzero((scores >= np.maximum(self.floors[rows], 1)).any(axis=0)):
                self._keep(rows[i], ids[leaf * LEAF:leaf * LEAF + LEAF], scores[:, i].astype(np.int64))

    def _keep(self, item: int, ids: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= max(self.floors[item], 1)
        ids = np.concatenate([self.best[item][0], ids[good]])
        scores = np.concatenate([self.best[item][1], scores[good]])
        first = np.lexsort((ids, -scores))[:self.top]
        self.best[item] = ids[first], scores[first]
        if len(first) == self.top:
            self.floors[item] = max(self.floors[item], scores[first[-1]])

    def rows(self) -> pa.RecordBatch:
        """``item, doc_id, score`` of all that is listed; ``item`` is its place in the block."""
        sizes = [len(ids) for ids, _ in self.best]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(self.items.order, sizes).astype(np.int32)),
             *[pa.array(np.concatenate([x[i] for x in self.best])) for i in (0, 1)]], ["item", "doc_id", "score"])


def _runs(pairs: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The distinct first values of sorted ``pairs``, and the second values of each."""
    leaves, starts = np.unique(pairs[:, 0], return_index=True)
    return leaves, np.split(pairs[:, 1], starts[1:]) if len(leaves) else []


def _ranked(vectors: DataFrame, items: Items, top: int, floors: np.ndarray, n_docs: int, n_terms: int) -> DataFrame:
    """``item, doc_id, score``: each task's best documents, of which the best of all are some."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Search(items, top, floors)
        for batch in batches:
            for at in range(0, len(batch), LOT):
                lot = batch.slice(at, LOT)
                # Python's integers, as the product can pass 64 bits.
                length = np.array([50 + 50 * n * n_docs // n_terms for n in lot["n"].to_pylist()], np.int64)
                owner = np.repeat(np.arange(len(lot)), lot["terms"].value_lengths().to_numpy(zero_copy_only=False))
                count = lot["counts"].flatten().to_numpy()
                value = 1_000_000_000 * count // (1000 * count + 20 * length[owner])
                found.add(lot["doc_id"].to_numpy(zero_copy_only=False), owner, lot["terms"].flatten().to_numpy(), value)
        yield found.rows()

    return vectors.select("doc_id", "n", "terms", "counts") \
        .mapInArrow(search, "item int, doc_id long, score long")


def _best(found: DataFrame, top: int) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def _blocks(items: DataFrame) -> Iterator[list[tuple[object, set[bytes]]]]:
    """All items with their terms, in blocks that fit the limits above; a longer item is a block of its own."""
    block: list[tuple[object, set[bytes]]] = []
    for row in items.orderBy("item_id", "text").toLocalIterator():
        own = set(terms_of(row.text))
        if block and (len(block) == ITEMS or len(own) + sum(len(x) for _, x in block) > TERMS):
            yield block
            block = []
        block.append((row.item_id, own))
    if block:
        yield block


def _block(docs: DataFrame, wanted: list[set[bytes]], top: int) -> DataFrame:
    """``item, rank, doc_id, score`` for the items of one block, given as their terms."""
    places = {term: i for i, term in enumerate(sorted(set().union(*wanted)))}
    vectors = saved(_vectors(docs, places), "term-vectors")
    total = vectors.agg(F.count(F.when(F.col("n") > 0, 1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = dict(vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect())  # the block's terms
    # A term that no document has weighs nothing, as no score needs it.
    weight = {i: math.floor(1000 * math.log((2 * total[0] + 2) / (2 * n + 1))) for i, n in held.items()}
    items = Items([{places[x]: weight.get(places[x], 0) for x in own} for own in wanted], max(len(places), 1))
    listed = vectors.where((F.size("terms") > 0) & F.col("doc_id").isNotNull())
    floors = np.zeros(len(wanted), np.int64)
    if total[0] > OPENING:
        # The last place among some documents can only be lower than among all, so it loses nothing.
        opening = _best(_ranked(listed.sample(OPENING / total[0], seed=1), items, top, floors, *total), top)
        row = {item: i for i, item in enumerate(items.order)}
        for item, score in opening.where(F.col("rank") == top).select("item", "score").collect():
            floors[row[item]] = score
    return _best(_ranked(listed, items, top, floors, *total), top)


def ranked_search(items: DataFrame, docs: DataFrame, top: int = 50) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``top`` best documents for each item.

    ``items`` has ``item_id, text``, ``docs`` has ``doc_id, text``. With N
    documents that have terms, L terms in them, n in this one and tf times the
    term, a shared term adds ``weight * (10**9 * tf // (1000 * tf + 20 * m))``
    with ``m = 50 + 50 * n * N // L``; its weight falls with the number of
    documents that have it. Equal scores go by ``doc_id``, and a score of 0
    isn't listed. Items are taken in blocks, each with one pass over the
    documents. Repeated items are answered once; items or documents without
    text have no terms. A document without an id counts, but isn't listed.
    """
    columns = ["item_id", "rank", "doc_id", "score"]
    key = items.schema["item_id"]
    kind = StructType([StructField("item", IntegerType()), StructField("item_id", key.dataType)])
    answers = docs.sparkSession.createDataFrame([], StructType([
        kind["item_id"], StructField("rank", IntegerType()), StructField("doc_id", LongType()),
        StructField("score", LongType())]))
    for block in _blocks(items.select("item_id", F.col("text").cast("binary").alias("text")).distinct()):
        names = docs.sparkSession.createDataFrame([(i, name) for i, (name, _) in enumerate(block)], kind)
        found = _block(docs, [own for _, own in block], top)
        answers = answers.unionByName(found.join(F.broadcast(names), "item").select(*columns))
    return answers


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents nearest to each benchmark item, to judge how much of it the corpus holds."""
    return ranked_search(spark.read.parquet(table_path(tables_dir, "benchmark")),
                         spark.read.parquet(table_path(tables_dir, "documents")))
