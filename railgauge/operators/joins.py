"""Join helpers."""

from __future__ import annotations

from collections.abc import Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, struct, zeroifnull

from railgauge.scratch import checkpoint

BROADCAST_LIMIT_SETTING = "spark.railgauge.broadcastLimitBytes"
_DEFAULT_LIMIT_BYTES = 64 * 1024 * 1024
_BYTES_PER_FIELD = 16
_VARIABLE_WIDTH = ("string", "binary", "array", "map", "struct")

_oversized_ratios: WeakKeyDictionary[DataFrame, float] = WeakKeyDictionary()


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size, in bytes, of a DataFrame that can be broadcast."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_LIMIT_BYTES)))


def _size_in_bytes(df: DataFrame) -> Column:
    row_bytes = lit(_BYTES_PER_FIELD * len(df.columns))
    for name, dtype in df.dtypes:
        if dtype.startswith(_VARIABLE_WIDTH):
            row_bytes += zeroifnull(octet_length(col(name).cast("string")))
    return F.sum(row_bytes).alias("bytes")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize the smaller side of a join and add a join hint based on its measured size.

    Spark's estimates are based on compressed files and can be far too high or too low. Adaptive
    query execution also finds the actual size, but only after shuffling the much larger side.

    A DataFrame within the limit is broadcast, unless the session disables broadcasts. Otherwise
    both sides are shuffled. If the size per partition is within the limit, a shuffle hash join
    avoids sorting the larger side. The fallback is a sort-merge join, which can spill to disk.
    """
    observation = Observation()
    df = checkpoint(df.observe(observation, _size_in_bytes(df)))
    size_bytes = observation.get["bytes"] or 0
    conf = df.sparkSession.conf
    limit_bytes = get_broadcast_limit(df.sparkSession)
    broadcast_enabled = not conf.get("spark.sql.autoBroadcastJoinThreshold").startswith(
        "-"
    )
    if size_bytes <= limit_bytes and broadcast_enabled:
        return broadcast(df)
    partition_bytes = size_bytes / int(conf.get("spark.sql.shuffle.partitions"))
    hinted = df.hint("shuffle_hash" if partition_bytes <= limit_bytes else "merge")
    if broadcast_enabled:
        _oversized_ratios[hinted] = size_bytes / max(limit_bytes, 1)
    return hinted


def is_oversized(df: DataFrame) -> bool:
    """Return whether size alone prevented a ``broadcast_if_small`` result from being broadcast."""
    return df in _oversized_ratios


def get_broadcast_size_ratio(df: DataFrame) -> float:
    """Return the ratio of a DataFrame's size to the broadcast limit. Requires ``is_oversized``."""
    return _oversized_ratios[df]


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left equi-join that treats null keys as equal."""
    key_struct = struct(*keys)
    right = right.withColumn("_keys", key_struct).drop(*keys)
    return left.withColumn("_keys", key_struct).join(right, "_keys", how).drop("_keys")
