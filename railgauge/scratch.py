"""Store intermediate results in the cluster's shared folder so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from railgauge.errors import NoSharedFolderError
from railgauge.sources.files import FileSystemClient

_SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(_SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise NoSharedFolderError(
                f"Set {_SHARED_FOLDER_SETTING} to a shared folder."
            )
        folder = tempfile.mkdtemp(prefix="railgauge-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage so consumers do not recompute it."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize a DataFrame as a Parquet table that is deleted when the application exits.

    Prefer this to ``checkpoint`` for large DataFrames: storage is compact, and readers get
    column pruning and accurate size statistics.
    """
    spark = df.sparkSession
    with FileSystemClient(spark).session_folder(
        get_shared_folder(spark), prefix
    ) as path:
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
