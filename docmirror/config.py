"""Settings shared by the jobs.

Values that must agree with the other parties of the protocol are stated
here once: the receiver's shared secret and the host that document links
point to. Both are parameters of the operators; these are the defaults.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Shared secret the receiver checks on every command (demo value of the tables).
DEFAULT_SECRET = "s7e-demo-7f3a91"

# Host prefix of document links written into notes and receipts.
DEFAULT_LINK_BASE = "https://docs.example.com"

# Upper bound of rows for a side that is broadcast after a size check. Keys take up to about 100 bytes a
# row, and every broadcast passes through the driver, so this keeps each near Spark's own limit of 10 MB.
DEFAULT_BROADCAST_ROWS = 100_000

# A table's next version is a whole snapshot once its changes since the last one exceed this many rows.
DEFAULT_DELTA_ROWS = 2_000_000


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that must write tables (versioned outputs, streaming state, lineage
    cuts) put them below this folder, so every executor can reach them.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return value.rstrip("/")


def recommended_conf() -> dict[str, str]:
    """Session settings the jobs are designed for.

    AQE coalesces small shuffle partitions and splits skewed join partitions
    (a shared subscription URL or the hot origin); the session time zone is
    pinned so timestamps compare the same everywhere; streaming state (the
    ids a receiver has answered) lives in RocksDB rather than the JVM heap.
    """
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }
