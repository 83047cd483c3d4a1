"""Session helpers: where a job may put intermediate data it writes itself."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder for intermediate tables and checkpoints.

    It is the session's checkpoint directory (``spark.checkpoint.dir``). Only a
    local-mode session without one gets a fresh temporary folder; on a cluster
    a missing setting is an error, because executors cannot share a local disk.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a folder shared by all executors"
            )
        configured = tempfile.mkdtemp(prefix="retailstar-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared folder for one run of a job."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def cluster_conf(input_bytes: int, cores: int, target_partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Spark settings sized for reading ``input_bytes`` on ``cores`` executor cores.

    Shuffle partitions start at one per ``target_partition_bytes`` of input
    (at least two waves of tasks) and adaptive execution coalesces the small
    ones and splits skewed ones at run time. Pass the result to
    ``SparkSession.builder.config(map=...)`` or ``spark-submit --conf``.
    """
    partitions = max(2 * cores, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(min(target_partition_bytes, 512 << 20)),
        "spark.sql.autoBroadcastJoinThreshold": str(64 << 20),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
