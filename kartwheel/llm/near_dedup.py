"""Near-duplicate documents: fast similarity sketches, banding and exact verification.

1. Every text gets the sketch of its shingle set (:mod:`kartwheel.llm.shingles`),
   and bands of it become bucket keys. Equal sets count as one from here on.
2. Sets that share a bucket form clusters: everything a set can be linked with
   is in its cluster. Only clusters of two or more sets go on.
3. The full sets of a cluster are compared exactly. A large cluster is cut
   into blocks and each pair of blocks is a group of its own, so no task gets
   more than two blocks.
4. Links make connected components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kartwheel.llm.repeats import text_key
from kartwheel.llm.shingles import shingle_sets, sketches
from kartwheel.llm.text_arrays import list_column, mix, random_words, text_blocks
from kartwheel.llm.work import components, saved
from kartwheel.sources.tables import table_path

BAND = 7  # values in a band, at most
BANDS = 24, 64  # least and, with more than one value in a band, largest number of bands
BLOCK_SETS, BLOCK_BYTES = 128, 4 << 20  # a block of a cluster: about so many sets and bytes


def bands_for(percent: int, miss: float = 1e-4) -> tuple[int, int]:
    """Number of bands and of values in each.

    Sets of just the wanted similarity share no band with a probability of at
    most ``miss``; more similar ones are missed far less often.
    """
    for size in range(BAND, 0, -1):
        meet = min(max(percent, 1), 99) ** size / 100 ** size
        bands = max(BANDS[0], math.ceil(math.log(miss) / math.log1p(-meet)))
        if bands <= BANDS[1]:
            break
    return bands, size


def _set_ids(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One number for each set, whatever the order of its values."""
    totals = np.concatenate([[np.uint64(0)], np.cumsum(mix(values, 3), dtype=np.uint64)])
    ends = np.cumsum(sizes)
    return mix(totals[ends] - totals[ends - sizes] + sizes.astype(np.uint64)).view(np.int64)


def _describe(width: int, percent: int):
    n_bands, size = bands_for(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_blocks(batch.column("text")):
                values, sizes = shingle_sets(texts, width)
                sketch = sketches(values, sizes, n_bands * size).astype(np.uint64)
                with np.errstate(over="ignore"):
                    parts = sketch.reshape(-1, n_bands, size) * random_words(4, size)
                    bands = mix(parts.sum(axis=2, dtype=np.uint64)
                                + np.arange(n_bands, dtype=np.uint64)).view(np.int64)
                yield pa.RecordBatch.from_arrays([
                    *(batch.column(x).slice(texts.first_row, len(texts)) for x in ("doc_id", "key")),
                    pa.array(texts.bounds[1:] - texts.bounds[:-1]), pa.array(sizes),
                    pa.array(_set_ids(values, sizes)),
                    list_column(bands[sizes > 0].ravel(), np.where(sizes > 0, n_bands, 0), pa.int64())],
                    ["doc_id", "key", "n_bytes", "n_shingles", "set_id", "bands"])
    return run


def _linked(values: np.ndarray, owner: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """For each set, the first set of the group that it is connected with by links."""
    shared, place = np.unique(values, return_inverse=True)
    many = np.bincount(place) > 1
    column = np.cumsum(many) - 1
    keep = many[place]
    owner, place = owner[keep], column[place[keep]]
    common = np.zeros((len(sizes), len(sizes)), dtype=np.float32)
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    for low in range(0, int(many.sum()), 4096):
        part = slice(*np.searchsorted(place, [low, low + 4096]))
        has = np.zeros((len(sizes), 4096), dtype=np.float32)
        has[owner[part], place[part] - low] = 1
        common += has @ has.T
    both = common.astype(np.int64)
    union = sizes[:, None] + sizes[None, :] - both
    links = 100 * both >= percent * union
    np.fill_diagonal(links, True)
    label = np.arange(len(sizes))
    while True:
        lower = np.where(links, label[None, :], len(sizes)).min(axis=1)
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def _verify(width: int, percent: int):
    """Links between the sets of each (cluster, block pair), as each set's link to a first one."""
    def links(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(parts).combine_chunks()
        sets, at = np.unique(table["set_id"].to_numpy(), return_index=True)
        values, owner, sizes = [], [], np.zeros(len(sets), np.int64)
        row = 0
        for texts in text_blocks(table["text"].chunk(0).take(pa.array(at))):
            found, n = shingle_sets(texts, width)
            values.append(found)
            owner.append(np.repeat(np.arange(row, row + len(n)), n))
            sizes[row:row + len(n)] = n
            row += len(n)
        first = _linked(np.concatenate(values), np.concatenate(owner), sizes, percent)
        linked = first != np.arange(len(sets))
        return pa.RecordBatch.from_arrays([pa.array(sets[linked]), pa.array(sets[first[linked]])],
                                          ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            keys = np.stack([batch.column(x).to_numpy() for x in ("cluster", "pair")])
            cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(),
                    len(batch)]
            for low, high in zip(cuts, cuts[1:]):
                if held and any(held[0].column(x)[0] != batch.column(x)[low]
                                for x in ("cluster", "pair")):
                    yield links(held)
                    held = []
                held.append(batch.slice(low, high - low))
        if held:
            yield links(held)
    return run


def near_duplicates(docs: DataFrame, percent: int = 85, width: int = 5) -> DataFrame:
    """``doc_id, key, n_shingles, set_id, component`` for each row of ``docs``.

    Two texts are linked if their sets of ``width``-word shingles have a
    Jaccard similarity of at least ``percent`` / 100; rows connected by links
    share ``component``. Texts with equal sets are linked; a text without words
    (or null) is linked with nothing and its ``component`` is null. ``key`` is
    the text's :func:`text_key`. Reads the columns ``doc_id`` and ``text``;
    repeated and null ids are allowed.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", text_key(F.col("text")).alias("key"))
    described = saved(docs.mapInArrow(_describe(width, percent), (
        "doc_id long, key long, n_bytes long, n_shingles long, set_id long, bands array<long>")), "sketches")
    bands = described.select("set_id", F.explode("bands").alias("band"))
    shared = saved(bands.groupBy("band").agg(F.min("set_id").alias("low"), F.max("set_id").alias("top"))
                   .where("low <> top").select("band", "low"), "buckets")
    near = bands.join(shared, "band").where("set_id <> low") \
        .select(F.col("set_id").alias("a"), F.col("low").alias("b")).distinct()
    clusters = components(near).withColumnsRenamed({"node": "set_id", "component": "cluster"})
    # One document stands for all with the same set.
    members = described.where("n_shingles > 0").groupBy("set_id").agg(
        F.min(F.struct("doc_id", "key", "n_bytes")).alias("doc")).select("set_id", "doc.*") \
        .join(clusters, "set_id")
    members = saved(members, "members")
    blocks = saved(members.groupBy("cluster").agg(F.greatest(
        F.ceil(F.count(F.lit(1)) / BLOCK_SETS), F.ceil(F.sum("n_bytes") / BLOCK_BYTES), F.lit(1))
        .cast("int").alias("blocks")), "blocks")
    members = (members.join(blocks, "cluster")
               .withColumn("block", F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")))
    texts = docs.groupBy("key").agg(F.first("text").alias("text"))
    pairs = (texts.join(members.drop("doc_id"), "key")
             .select("cluster", "block", "set_id", "text", F.explode(
                 F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
             .select("cluster", "set_id", "text", (
                 F.least("block", "other") * F.lit(1 << 31).cast("long")
                 + F.greatest("block", "other")).alias("pair")))
    links = (pairs.repartition("cluster", "pair").sortWithinPartitions("cluster", "pair")
             .mapInArrow(_verify(width, percent), "a long, b long"))
    joined = components(saved(links, "links")).withColumnRenamed("node", "set_id")
    return described.select("doc_id", "key", "n_shingles", "set_id").join(joined, "set_id", "left").select(
        "doc_id", "key", "n_shingles", "set_id",
        F.when(F.col("n_shingles") > 0, F.coalesce("component", F.xxhash64(F.lit(17), "set_id")))
        .alias("component"))


def without_near_duplicates(docs: DataFrame, percent: int = 85, width: int = 5) -> DataFrame:
    """``docs`` with one row of each group of near copies: the one with the smallest ``doc_id``.

    Texts without words stay. All columns stay as they are. Rows with the same
    id and text count as one.
    """
    rows = near_duplicates(docs, percent, width)
    own = F.struct("doc_id", "key")
    kept = saved(rows.where("component is not null").groupBy("component").agg(F.min(own).alias("row"))
                 .select("row.*").union(rows.where("component is null").select("doc_id", "key").distinct())
                 .select(F.col("doc_id").alias("_id"), F.col("key").alias("_key")), "kept")
    keyed = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"),
                        text_key(F.col("text")).alias("key"))
    return (keyed.join(kept, (keyed.key == kept._key) & keyed.id.eqNullSafe(kept._id))
            .dropDuplicates(["_key", "_id"]).select("row.*"))


def near_dedup_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of near copies, and whether it is the one to keep.

    ``component_id`` is the smallest id of the group; a document without words
    is its own group.
    """
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    rows = saved(near_duplicates(docs), "rows")
    first = saved(rows.where("component is not null").groupBy("component")
                  .agg(F.min("doc_id").alias("first_id")), "groups")
    group = F.coalesce("first_id", "doc_id")
    return rows.join(first, "component", "left").select(
        "doc_id", "n_shingles", group.alias("component_id"),
        F.col("doc_id").eqNullSafe(group).alias("kept"))
