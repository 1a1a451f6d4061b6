"""Tables bucketed by ``trip_id`` to avoid shuffles in joins."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod

from railgauge.sources.files import FileSystemClient
from railgauge.sources.parquet import declared_types


@dataclass(frozen=True)
class BucketedTable:
    """A Parquet table partitioned by one column and bucketed by ``trip_id``.

    Spark keeps bucketing metadata only in its catalog, which may not outlive the session, so a
    sidecar file records the partition and bucket spec for later sessions to register the table.
    Joins on ``trip_id`` plus other keys use the buckets only when
    ``spark.sql.requireAllClusterKeysForCoPartition`` is disabled, as in ``build_session``.
    """

    spark: SparkSession
    path: str
    schema: str

    def stamp(self) -> str | None:
        """Return the fingerprint stored with the table, or None until the write completes."""
        return FileSystemClient(self.spark).read_note(self._note).get("stamp")

    def write(
        self, df: DataFrame, partition_col: str, num_buckets: int, fingerprint: str
    ) -> None:
        """Write to a new folder. Rebalancing splits skewed buckets across multiple tasks."""
        table_name = f"railgauge_{uuid.uuid4().hex}"
        (
            df.withColumn("_bucket", pmod(F.hash("trip_id"), num_buckets))
            .hint("rebalance", partition_col, "_bucket")
            .drop("_bucket")
            .write.partitionBy(partition_col)
            .bucketBy(num_buckets, "trip_id")
            .saveAsTable(table_name, "parquet", path=self._location)
        )
        # The table is external, so dropping it removes the catalog entry but keeps the files.
        self.spark.sql(f"DROP TABLE {table_name}")
        metadata = {
            "name": table_name,
            "partition": partition_col,
            "buckets": num_buckets,
            "stamp": fingerprint,
        }
        FileSystemClient(self.spark).write_note(self._note, metadata)

    def read(self) -> DataFrame:
        metadata = FileSystemClient(self.spark).read_note(self._note)
        # Derive the name from the location too, since the folder may have been moved or copied.
        table_name = f"railgauge_{uuid.uuid5(uuid.NAMESPACE_URL, metadata['name'] + self._location).hex}"
        columns = declared_types(self.schema)
        [partition_col] = columns.keys() & {metadata["partition"]}
        if not self.spark.catalog.tableExists(table_name):
            location = self._location.replace("\\", "\\\\").replace("'", "\\'")
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {table_name} ({self.schema}) USING parquet "
                f"PARTITIONED BY ({partition_col}) "
                f"CLUSTERED BY (trip_id) INTO {metadata['buckets']:d} BUCKETS LOCATION '{location}'"
            )
        self.spark.catalog.recoverPartitions(table_name)
        return self.spark.table(table_name).select(*columns)

    @property
    def _location(self) -> str:
        return FileSystemClient(self.spark).in_full(self.path)

    @property
    def _note(self) -> str:
        return f"{self.path}/_buckets.json"
