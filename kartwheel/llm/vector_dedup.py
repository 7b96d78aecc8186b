"""Near-duplicate embeddings, found by binary codes of randomly rotated vectors.

Vectors are rotated at random and cut to one sign for each dimension. With a
stored correction factor, a code gives an unbiased estimate of its vector's
inner product with any other, and a bound on its error. Only pairs whose bound
allows the wanted cosine are computed exactly, in double precision.

Pairs to estimate share the signs of one of several further rotations. Their
number follows from the number of vectors, so that buckets stay small, and the
wanted recall. A bucket with many vectors is compared in pairs of blocks.
Equal vectors count as one with so many copies, and are never compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kartwheel.llm.groups import whole_groups
from kartwheel.llm.text_arrays import list_column
from kartwheel.llm.work import components, saved
from kartwheel.sources.tables import table_path

BLOCK = 256  # vectors of a bucket that one group may hold twice
LOT_BYTES = 4 << 20
PAIRS = 1 << 18  # pairs estimated at once
SURE = 4.0  # standard errors within which an estimate is trusted


def tables_for(n: int, cosine: float, miss: float = 0.002) -> tuple[int, int]:
    """Signs of a bucket and number of rotations, for ``n`` vectors.

    Two vectors of just the wanted cosine meet in no rotation with a
    probability of ``miss``; nearer ones are missed far less often.
    """
    bits = min(60, max(6, round(math.log2(max(n, 1) / 8 + 1))))
    meet = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, math.ceil(math.log(miss) / math.log1p(-meet))


def _rotation(size: int, seed: int) -> np.ndarray:
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def _encode(bits: int, tables: int):
    """Usable vectors with their bucket in each table; others are left out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("embedding")
            sizes = column.value_lengths().fill_null(0).to_numpy()
            for size in np.unique(sizes[sizes > 0]).tolist():
                rows = np.flatnonzero(sizes == size)
                flat = column.take(pa.array(rows)).flatten()
                raw = flat.cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False) \
                    .reshape(-1, size)
                good = np.isfinite(raw).all(axis=1) & (raw != 0).any(axis=1)
                raw, rows = raw[good], rows[good]
                codes = []
                signs = np.zeros((len(raw), 0), bool)
                seed = 100
                for _ in range(tables):
                    while signs.shape[1] < bits:
                        signs = np.hstack([signs, raw @ _rotation(size, seed) > 0])
                        seed += 1
                    codes.append(signs[:, :bits] @ (1 << np.arange(bits, dtype=np.int64)))
                    signs = signs[:, bits:]
                codes = np.stack(codes, axis=1) if len(raw) else np.zeros((0, tables), np.int64)
                yield pa.RecordBatch.from_arrays([
                    *(batch.column(x).take(pa.array(rows)) for x in ("row", "label", "copies")),
                    list_column(raw.ravel(), np.full(len(raw), size), pa.float64()),
                    list_column(codes.ravel(), np.full(len(raw), tables), pa.int64())],
                    ["row", "label", "copies", "vector", "codes"])
    return run


def _compare(cosine: float):
    """Links of each vector within a lot of buckets: how many, and one that connects it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["bucket", "pair"], LOT_BYTES):
            bucket, pair, row, place, block, own = (
                table[x].to_numpy() for x in ("bucket", "pair", "row", "place", "block", "low"))
            n = len(row)
            fresh = np.ones(n, bool)
            fresh[1:] = (bucket[1:] != bucket[:-1]) | (pair[1:] != pair[:-1])
            ends = np.append(np.flatnonzero(fresh)[1:], n)[np.cumsum(fresh) - 1]
            vectors, codes = (table[x].chunk(0) for x in ("vector", "codes"))
            lengths = vectors.value_lengths().to_numpy()
            size = int(lengths.max())
            raw = np.zeros((n, size))
            raw[np.arange(size) < lengths[:, None]] = vectors.flatten().to_numpy()
            codes = codes.flatten().to_numpy().reshape(n, -1)
            unit = raw / np.linalg.norm(raw, axis=1, keepdims=True)
            turned = (unit @ _rotation(size, 7)).astype(np.float32)
            code = np.where(turned > 0, 1, -1).astype(np.float32) / np.float32(math.sqrt(size))
            factor = np.einsum("ij,ij->i", code, turned)
            error = SURE * np.sqrt((1 / factor ** 2 - 1).clip(0) / max(1, size - 1)) + 1e-4
            after = np.maximum(ends - np.arange(n) - 1, 0)
            begins = np.concatenate([[0], np.cumsum(after)])
            found = []
            for low in range(0, int(begins[-1]), PAIRS):
                flat = np.arange(low, min(low + PAIRS, int(begins[-1])))
                i = np.searchsorted(begins, flat, side="right") - 1
                j = i + 1 + flat - begins[i]
                # Two blocks' own pairs are left to the groups of one block.
                keep = (row[i] != row[j]) & (lengths[i] == lengths[j]) & (
                    (pair[i] == own[i]) | (block[i] != block[j]))
                i, j = i[keep], j[keep]
                keep = np.einsum("ij,ij->i", code[i], turned[j]) / factor[i] + error[i] >= cosine
                i, j = i[keep], j[keep]
                keep = np.einsum("ij,ij->i", unit[i], unit[j]) >= cosine
                i, j = i[keep], j[keep]
                # A pair counts in the first table where it meets.
                keep = (codes[i] == codes[j]).argmax(axis=1) == place[i]
                found.append((i[keep], j[keep]))
            i, j = (np.concatenate([x[k] for x in found]) if found else np.zeros(0, int) for k in (0, 1))
            label = np.arange(n)
            while True:
                lower = label.copy()
                np.minimum.at(lower, i, label[j])
                np.minimum.at(lower, j, label[i])
                lower = lower[lower]
                if (lower == label).all():
                    break
                label = lower
            copies = table["copies"].to_numpy()
            links = np.zeros(n, np.int64)
            np.add.at(links, i, copies[j])
            np.add.at(links, j, copies[i])
            some = links > 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(row[some]), pa.array(row[label[some]]), pa.array(links[some])], ["a", "b", "n"])
    return run


def near_vectors(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row of ``vectors``.

    Rows of equal ``label`` are linked if the cosine of ``embedding`` is at
    least ``cosine``. A null label, or a vector that is null, zero, or has null
    or non-finite components, is linked with nothing; vectors of different
    length are not linked. ``component_id`` is the smallest ``vec_id`` that
    links reach. Rows that share an id are linked as rows of their own.
    """
    # A hash skips null components, so they are marked first.
    same = F.when(F.col("label").isNotNull() & F.col("embedding").isNotNull(), F.xxhash64(
        "label", F.transform("embedding", lambda x: F.coalesce(x, F.lit(float("nan"))))))
    rows = saved(vectors.select(F.monotonically_increasing_id().alias("row"),
                                F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding",
                                same.alias("same")), "vectors")
    # One row stands for all with the same label and vector.
    classes = saved(rows.where("same is not null").groupBy("same")
                    .agg(F.min("row").alias("row"), F.count(F.lit(1)).alias("copies")), "classes")
    bits, tables = tables_for(classes.count(), cosine)
    encoded = saved(rows.drop("same").join(classes, "row")
                    .select("row", F.xxhash64("label").alias("label"), "copies", "embedding")
                    .mapInArrow(_encode(bits, tables), (
                        "row long, label long, copies long, vector array<double>, codes array<long>")), "codes")
    places = encoded.select("row", "label", F.posexplode("codes").alias("place", "code")) \
        .select("row", "place", F.xxhash64("label", "place", "code").alias("bucket"))
    crowded = saved(places.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
                    .select("bucket", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")), "buckets")
    met = (encoded.select("*", F.posexplode("codes").alias("place", "code"))
           .withColumn("bucket", F.xxhash64("label", "place", "code")).drop("label", "code")
           .join(crowded, "bucket")
           .withColumn("block", F.pmod(F.xxhash64("row"), F.col("blocks")).cast("int"))
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))

    def numbered(a: str, b: str) -> F.Column:
        return F.least(a, b).cast("long") * (1 << 31) + F.greatest(a, b)

    met = met.select("bucket", numbered("block", "other").alias("pair"), "row", "place", "block",
                     numbered("block", "block").alias("low"), "copies", "vector", "codes")
    links = saved(met.repartition("bucket", "pair").sortWithinPartitions("bucket", "pair")
                  .mapInArrow(_compare(cosine), "a long, b long, n long"), "links")
    counts = links.groupBy("a").agg(F.sum("n").alias("n_links"))
    groups = components(links.select("a", "b")).join(counts, F.col("node") == F.col("a")) \
        .select(F.col("node").alias("row"), "n_links", "component")
    groups = (encoded.select("row").join(classes, "row").join(groups, "row", "left").select(
        "same", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", F.xxhash64(F.lit(17), "row")).alias("component")))
    named = saved(rows.select("same", "vec_id").join(groups, "same", "left"), "named")
    first = saved(named.where("component is not null").groupBy("component")
                  .agg(F.min("vec_id").alias("first_id")), "first")
    group = F.coalesce("first_id", "vec_id")
    return named.join(first, "component", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), group.alias("component_id"),
        F.col("vec_id").eqNullSafe(group).alias("kept"))


def vector_dedup_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding's near copies with the same label, and the one of each group to keep."""
    return near_vectors(spark.read.parquet(table_path(tables_dir, "embeddings")))
