"""Replay an archived table through a streaming job to backfill the job's tables."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from railgauge.scratch import new_scratch_path
from railgauge.sources.files import FileSystemClient

NUM_DELIVERIES = 2


class Replay:
    """Stages an archive as files and delivers them to an inbox folder in batches."""

    def __init__(
        self,
        archive_df: DataFrame,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
        num_deliveries: int = NUM_DELIVERIES,
    ) -> None:
        folder = new_scratch_path(archive_df.sparkSession, "replay")
        self.inbox = f"{folder}/inbox"
        self._waiting = f"{folder}/waiting"
        self._files = FileSystemClient(archive_df.sparkSession)

        writer = archive_df.write.format(file_format).options(**(options or {}))
        writer.option(
            "maxRecordsPerFile", ceil(archive_df.count() / num_deliveries)
        ).save(self._waiting)
        self.undelivered = self._files.matching(self._waiting, "part-*")
        self._files_per_delivery = ceil(len(self.undelivered) / num_deliveries)

    def deliver(self) -> None:
        """Move the next batch of files into the inbox, in archive order."""
        for name in self.undelivered[: self._files_per_delivery]:
            self._files.move(f"{self._waiting}/{name}", f"{self.inbox}/{name}")
        del self.undelivered[: self._files_per_delivery]


def run_replays(
    replays: Collection[Replay], start_query: Callable[[], StreamingQuery]
) -> None:
    """Deliver all files in batches, resuming the query and awaiting termination after each one."""
    while True:
        for replay in replays:
            replay.deliver()
        start_query().awaitTermination()
        if not any(replay.undelivered for replay in replays):
            return
