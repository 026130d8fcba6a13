"""Spark settings for streaming queries, applied per query rather than to the session."""

import math

from pyspark.sql import SparkSession

from pipekit.session import is_single_machine, shuffle_partitions

# Keep state in RocksDB on executor disks instead of on the heap, and checkpoint only the changelog.
CLUSTER_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# On a local file system, Spark's default rename spawns several processes per checkpoint file.
# Spark's checksums are redundant because Hadoop already keeps one for each file.
LOCAL_STATE_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}
# For queries ending in ``aggregate_by_session``: merge sessions within each partition first,
# so only a few rows are shuffled for a hot key.
LOCAL_SESSION_MERGE_CONF = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}
# For queries ending in ``join_in_windows`` or ``deduplicate_messages``. They emit rows without waiting for
# a window to close, so state can be evicted with the next input instead of in a no-data micro-batch.
NO_EMPTY_BATCHES_CONF = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
# For sinks that shuffle: let AQE coalesce small partitions, even in stateful queries and cached plans,
# so that a small micro-batch is not written as one tiny file per shuffle partition.
COALESCE_SHUFFLE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_TASKS_PER_SMALL_STORE = 4


def get_default_state_conf(spark: SparkSession) -> dict[str, str]:
    """Return the local or cluster state store defaults, omitting keys already set on the session."""
    defaults = CLUSTER_STATE_CONF
    if is_single_machine(spark):
        defaults = LOCAL_STATE_CONF | {
            _SHUFFLE_PARTITIONS_KEY: str(spark.sparkContext.defaultParallelism)
        }
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


def get_small_state_conf(spark: SparkSession) -> dict[str, str]:
    """Return settings that reduce shuffle partitions for an aggregation with one row per window.

    Every partition's state store is checkpointed, even if it is empty.
    """
    default_partitions = int(
        get_default_state_conf(spark).get(
            _SHUFFLE_PARTITIONS_KEY, shuffle_partitions(spark)
        )
    )
    return {
        _SHUFFLE_PARTITIONS_KEY: str(
            math.ceil(default_partitions / _TASKS_PER_SMALL_STORE)
        )
    }
