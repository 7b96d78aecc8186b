"""Session settings and the shared work folder used to cut lineage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC dates, adaptive execution with skew
# splitting, and ANSI casts (bad values fail loudly unless try_* is used).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def scale_conf(total_cores: int, shuffled_bytes: int) -> dict[str, str]:
    """Partitioning settings for a cluster whose largest shuffle moves ``shuffled_bytes``.

    That is what is left of the input after filters, column pruning and partial
    aggregation, as the job's "shuffle write" figure shows it.
    Shuffles start with enough partitions for about 128 MB each (at least
    three waves of tasks) and adaptive execution coalesces them down to
    128 MB after measuring; scans read 256 MB splits; a join partition is
    split as skewed above 256 MB and five times the median. Automatic
    broadcasts stay at 64 MB, measured at run time by adaptive execution.
    The numbers of requests that streams have seen go
    to the RocksDB state store, off the JVM heap; set this before a stream's
    first start, as a checkpoint keeps its store type.
    """
    target = 128 * 1024 * 1024
    partitions = max(3 * total_cores, -(-shuffled_bytes // target))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "kartwheel", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    Jobs that must survive executor loss or restarts write their
    intermediate tables and stream checkpoints below this folder, so it has
    to be on storage every executor can reach. When the session names none,
    a folder inside the session's warehouse directory (where the cluster
    keeps its managed tables) is used and registered as the checkpoint
    directory, so ``DataFrame.checkpoint`` writes there too.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        root = f"{warehouse}/_kartwheel_checkpoints"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a shared folder (see :func:`checkpoint_root`)."""
    checkpoint_root(spark)


def fresh_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` materialised in the shared checkpoint folder, with its lineage cut.

    Use as ``df.transform(checkpointed)``: later stages read the saved rows
    instead of recomputing the plan, and a lost executor costs a re-read,
    not a recomputation from the start.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()
