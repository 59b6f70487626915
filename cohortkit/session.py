"""Session settings and the shared work folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str | None = None, app_name: str = "cohortkit", **conf) -> SparkSession:
    """A session with adaptive execution on and UTC as the session time zone.

    ``master`` is only needed outside ``spark-submit`` (for example
    ``local[8]`` on a laptop).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    On a local master with no folder configured, a fresh temporary folder is
    set, so single-machine runs work out of the box. On a cluster the folder
    must be configured, since a machine-local folder is not visible to other
    executors.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if sc.master.startswith("local"):
        path = tempfile.mkdtemp(prefix="cohortkit-")
        sc.setCheckpointDir(path)
        return path
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared checkpoint folder for a job's tables."""
    return "/".join([checkpoint_dir(spark), "cohortkit", *parts])


# Target size of a task's input split and of a shuffle partition.
PARTITION_BYTES = 256 * 1024 * 1024


def input_size_bytes(spark: SparkSession, *paths: str) -> int:
    """Total size of the files under ``paths``, from the file listing only
    (the binaryFile source is asked for lengths, not content)."""
    total = 0
    for p in paths:
        listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(p)
        total += listing.agg(F.sum("length")).first()[0] or 0
    return int(total)


# Every map task leaves a block for every shuffle partition; beyond this many, opening them costs more than reading them.
MAX_SHUFFLE_BLOCKS = 1_000_000_000
SHUFFLED_SHARE = 0.1  # of the input; jobs aggregate before they shuffle


def cluster_conf(input_bytes: int, partition_bytes: int = PARTITION_BYTES) -> dict[str, str]:
    """Shuffle and scan settings sized to the input.

    The number of shuffle partitions follows from the expected shuffle volume
    (at least 200). Both grow with the input, and so would the number of
    shuffle blocks, with its square; splits and partitions therefore get larger
    once there would be too many. Adaptive execution merges partitions that
    turn out small and splits skewed ones. Streaming state goes to RocksDB,
    which keeps large keyed state off the JVM heap.
    """
    partition_bytes = max(partition_bytes, int(input_bytes * (SHUFFLED_SHARE / MAX_SHUFFLE_BLOCKS) ** 0.5))
    initial = max(200, -(-int(input_bytes * SHUFFLED_SHARE) // partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(initial),
        "spark.sql.shuffle.partitions": str(initial),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }
