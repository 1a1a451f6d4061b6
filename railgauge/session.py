"""SparkSession setup for the CLI. The library itself works with any session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_COMMON_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Avoid shuffling a table bucketed by trip_id when joining on trip_id plus other keys.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Streams never drop late data, so their state is unbounded and belongs on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}


def _build_local_config(cores: int) -> dict[str, str]:
    """Return local-mode settings tuned for a few cores and small files."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": str(256 * 1024),
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": "false",
        # Avoid writing a checksum file for each of the many small daily files.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    }


def build_session(
    local_cores: int | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a local session on ``local_cores`` cores, or use ``spark-submit``'s master if unset."""
    config = dict(_COMMON_CONFIG)
    if local_cores:
        config.update(_build_local_config(local_cores))
    config.update(overrides or {})
    return SparkSession.builder.appName("railgauge").config(map=config).getOrCreate()
