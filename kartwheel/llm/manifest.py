"""A Merkle manifest of a dataset: one root hash, and for each row the proof that it belongs to it.

Rows are the leaves of one binary hash tree per group, and the roots of the
groups are the leaves of a last tree. A node's place in its tree is its rank,
split into binary digits. Within a block of ``2 ** DIGITS`` neighbouring nodes
the digit columns are grouped away one after the other, so that each node
becomes a struct that holds its children. The tops of the blocks are rolled up
in the same way, until one node is left. Then each block hands its rows the
hashes beside their way up.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kartwheel.functions.ordering import with_running_sum
from kartwheel.llm.work import saved
from kartwheel.sources.tables import table_path

DIGITS = 8  # levels of a tree that are rolled up in one block
STEPS = "array<struct<before:string,after:string>>"


def digest(*parts: Column) -> Column:
    """The lowercase hex SHA-256 of texts put together."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def leaf_hash(*columns: Column) -> Column:
    """The hash of a row's values: each as its UTF-8 length, a colon and its text, or ``-`` for null."""
    texts = [column.cast("string") for column in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-"))
                    for x in texts])


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's hash and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, step: digest(step["before"], node, step["after"]))


def _blocks(nodes: DataFrame) -> DataFrame:
    """``tree, n, rank, node``: the top of each block, with all below it nested inside.

    ``nodes`` has ``tree, n`` (nodes in the tree), ``rank`` (from 0), ``hash, item``.
    A level is only hashed while its tree has several nodes there.
    """
    size = F.col("n")
    keys = ["tree", "n", "block"]
    digits = [f"digit_{i}" for i in reversed(range(DIGITS))]
    rows = nodes.select(
        "tree", "n", F.shiftright("rank", DIGITS).alias("block"),
        *[F.shiftright("rank", i).bitwiseAND(1).alias(f"digit_{i}") for i in reversed(range(DIGITS))],
        F.struct("hash", "item").alias("node")).repartition("tree", "block")
    for level in range(DIGITS):
        digit = digits.pop()
        pair = [F.max(F.when(F.col(digit) == i, F.col("node"))) for i in (0, 1)]
        rows = rows.groupBy(*keys, *digits).agg(F.array_compact(F.array(*pair)).alias("children"))
        hashes = F.transform("children", lambda child: child["hash"])
        rows = rows.select(*keys, *digits, F.struct(
            F.when(size > 2 ** level, digest(F.array_join(hashes, ""))).otherwise(hashes[0]).alias("hash"),
            "children").alias("node"))
    return rows.select("tree", F.ceil(size / 2 ** DIGITS).alias("n"), F.col("block").alias("rank"), "node",
                       size.alias("below"))


def _leaves(node: Column, steps: Column, size: Column, level: int) -> Column:
    """All nodes at the foot of a block as ``item, hash, steps``; ``steps`` lead from a node to the root."""
    if not level:
        return F.array(F.struct(node["item"].alias("item"), node["hash"].alias("hash"), steps.alias("steps")))
    children = node["children"]

    def below(child: Column, i: Column) -> Column:
        step = F.struct(F.when(i == 1, children[0]["hash"]).otherwise("").alias("before"),
                        F.when((i == 0) & (F.size(children) == 2), F.get(children, F.lit(1))["hash"])
                        .otherwise("").alias("after"))
        own = F.when(size > 2 ** (level - 1), F.array(step)).otherwise(F.array().cast(STEPS))
        return _leaves(child, F.concat(own, steps), size, level - 1)

    return F.flatten(F.transform(children, below))


def _proofs(nodes: DataFrame, above: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``item, hash, steps, tops`` for each node.

    ``above`` gets the roots of all trees (``tree, rank, hash``) and adds the
    ``steps`` and ``tops`` that lie above them.
    """
    blocks = saved(_blocks(nodes), "blocks")
    tops = blocks.select("tree", "n", "rank", F.col("node.hash").alias("hash"))
    if blocks.where(F.col("n") > 1).isEmpty():
        way_up = above(tops)
    else:
        way_up = _proofs(tops.withColumn("item", F.struct("tree", "rank")), above) \
            .select("item.tree", "item.rank", "steps", "tops")
    # The way above a block joins its group like one more member.
    whole = blocks.select("tree", "rank", "node", "below").unionByName(way_up, allowMissingColumns=True) \
        .groupBy("tree", "rank").agg(*[F.max(x).alias(x) for x in ("node", "below", "steps", "tops")])
    return whole.select(F.explode(_leaves(F.col("node"), F.col("steps"), F.col("below"), DIGITS)).alias("leaf"), "tops") \
        .select("leaf.*", "tops")


def _root(top: DataFrame) -> DataFrame:
    return top.select("tree", "rank", F.array().cast(STEPS).alias("steps"), F.array("hash").alias("tops"))


def _over_groups(roots: DataFrame) -> DataFrame:
    """The steps from each group's root to the root of all, and both these hashes."""
    ranked = with_running_sum(roots.select(F.lit(0).alias("all"), F.col("tree").alias("item"), "hash"),
                              ["all"], [F.col("item")], F.lit(1), "rank", "n")
    found = _proofs(ranked.withColumnRenamed("all", "tree"), _root)
    return found.select(F.col("item").alias("tree"), F.lit(0).cast("long").alias("rank"), "steps",
                        F.concat(F.array("hash"), "tops").alias("tops"))


def manifest(docs: DataFrame, columns: list[str], key: str = "doc_id", group: str = "lang",
             carry: list[str] | None = None) -> DataFrame:
    """``carry`` (default: ``key`` and ``group``), ``leaf, subroot, root`` and ``proof`` for each row.

    A leaf is the hash of the row's ``columns``. The rows of each ``group``
    (null is one, too) form a tree in the order of ``key``; their ``subroot``
    is its root. The subroots in the order of their groups, null first, form
    the tree that ends in ``root``. Two neighbours make a node of the next
    level; a last one without a neighbour is hashed alone. ``proof`` holds
    what stands before and after a row's own hash at each level, see
    :func:`folded`. Repeated rows and keys are leaves of their own, ordered by
    their hash. No rows give no rows.
    """
    carry = carry or [key, group]
    leaves = saved(docs.select(F.struct(*carry).alias("item"), F.col(key).alias("key"),
                               F.col(group).alias("group"),
                               leaf_hash(*[F.col(x) for x in columns]).alias("hash")), "leaves")
    groups = leaves.groupBy("group").agg(F.count(F.lit(1)).alias("size"))
    first = with_running_sum(groups, [], [F.col("group")], F.col("size"), "tree", "total")
    nodes = with_running_sum(leaves, ["group"], [F.col("key"), F.col("hash")], F.lit(1), "rank", "n")
    # A tree goes by the number of rows in earlier groups, which is never null.
    nodes = saved(nodes.join(saved(first.select(F.col("group").alias("own"), "tree"), "trees"),
                             F.col("group").eqNullSafe(F.col("own"))).select("tree", "n", "rank", "hash", "item"),
                  "nodes")
    return _proofs(nodes, _over_groups).select(
        "item.*", F.col("hash").alias("leaf"), F.col("tops")[0].alias("subroot"), F.col("tops")[1].alias("root"),
        F.col("steps").alias("proof"))


def manifest_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest of all documents, and a drill: every seventh one or so is altered and must be found out.

    The proof of an altered document no longer leads to the root, so ``verified`` is false.
    """
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "source", "lang", "n_chars", "text")
    altered = (F.crc32(F.col("doc_id").cast("string")) % 7 == 0) & F.col("n_chars").isNotNull()
    claimed = F.when(altered, leaf_hash(*[F.col(x) + 1 if x == "n_chars" else F.col(x) for x in docs.columns]))
    proved = manifest(docs.withColumn("claimed", claimed), docs.columns, carry=["doc_id", "claimed"])
    beside = F.transform("proof", lambda step: F.concat(step["before"], step["after"]))
    return proved.select(
        "doc_id", "leaf", "subroot", "root", digest(F.array_join(beside, "")).alias("proof_sha256"),
        folded(F.coalesce("claimed", "leaf"), F.col("proof")).alias("folded_root")) \
        .withColumn("verified", F.col("folded_root") == F.col("root"))
