"""Ingest each service date as soon as the source index announces a new or revised file."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from railgauge.jobs.delay_ingest import DelayIngest
from railgauge.operators.reconcile import get_latest_announcements
from railgauge.sources.ledger import filter_valid_rows
from railgauge.streaming.readers import for_each_batch


def start_index_ingest(
    announcements_df: DataFrame,
    ingest_factory: Callable[[], DelayIngest],
    checkpoint_location: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Run the ingest on each batch from ``read_index_stream``, logging and skipping malformed rows.

    ``ingest_factory`` is called per batch so that the ingest sees the current event and schedule
    files. The manifest determines which dates are stale, so retrying a batch is idempotent. A
    failed date stays stale until it is announced again or a batch ingest picks it up.
    """

    def ingest_batch(batch_df: DataFrame, _batch_id: int) -> None:
        ingest_factory().run(
            get_latest_announcements(filter_valid_rows(batch_df)), dates_per_save=0
        )

    return for_each_batch(announcements_df, ingest_batch, checkpoint_location, interval)
