"""Read and write the source index of daily files and the ingestion manifest, as CSV with a header.

Both have one row per date, so each is stored as a single human-readable file.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    coalesce,
    count,
    isnotnull,
    isnull,
    struct,
    to_csv,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from railgauge.scratch import checkpoint
from railgauge.sources import schemas
from railgauge.sources.files import FileSystemClient
from railgauge.sources.tables import empty_frame

log = logging.getLogger(__name__)

CORRUPT_RECORD_COLUMN = "_unparsed"
_MAX_LOGGED_ROWS = 20
_DIALECT = {"header": "true", "escape": '"', "timeZone": "UTC"}
READ_OPTIONS = {
    **_DIALECT,
    "multiLine": "true",
    "mode": "FAILFAST",
    # Reject a file whose header does not match the schema instead of reading it by position.
    "enforceSchema": "false",
    # An unquoted empty field is always null. This keeps a quoted empty string from being null too.
    "nullValue": "\\N",
}
# The index is produced upstream, so one malformed row must not block the other dates.
INDEX_OPTIONS = {
    **READ_OPTIONS,
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
}
WRITE_OPTIONS = {
    **_DIALECT,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_index(
    spark: SparkSession, path: str, quarantine_path: str | None = None
) -> DataFrame:
    """Read the source index and return the rows that pass ``filter_valid_rows``.

    Column order and extra columns are ignored. Timestamps without a time zone are read as UTC.
    """
    declared_fields = {
        field.name: field for field in StructType.fromDDL(schemas.SOURCE_INDEX_SCHEMA)
    }
    column_names = [
        *spark.read.options(**_DIALECT).csv(path).columns,
        CORRUPT_RECORD_COLUMN,
    ]
    fields = [
        declared_fields.get(name, StructField(name, StringType()))
        for name in column_names
    ]
    parsed_df = spark.read.schema(StructType(fields)).options(**INDEX_OPTIONS).csv(path)
    return filter_valid_rows(
        parsed_df.select(*declared_fields, CORRUPT_RECORD_COLUMN), quarantine_path
    )


def filter_valid_rows(
    parsed_df: DataFrame, quarantine_path: str | None = None
) -> DataFrame:
    """Drop malformed rows and rows with no date from an index read with ``INDEX_OPTIONS``.

    Rejected rows are logged and, if ``quarantine_path`` is set, written there as CSV with columns
    ``service_date, reason, text``. Their dates are treated as absent from the index, so the data
    stored for them is retained until the rows are fixed.
    """
    reason = when(isnotnull(CORRUPT_RECORD_COLUMN), "garbled").when(
        isnull("service_date"), "no_date"
    )
    observation = Observation()
    # Spark prunes columns when parsing CSV, so checkpoint to validate each row once on all fields.
    flagged_df = checkpoint(
        parsed_df.withColumn("reason", reason).observe(observation, count("reason"))
    )
    row_text = coalesce(
        CORRUPT_RECORD_COLUMN,
        to_csv(struct(*parsed_df.drop(CORRUPT_RECORD_COLUMN).columns), WRITE_OPTIONS),
    )
    rejected_df = flagged_df.dropna(subset="reason").select(
        "service_date", "reason", row_text.alias("text")
    )
    if rejected_count := sum(observation.get.values()):
        examples = [row.text for row in rejected_df.take(_MAX_LOGGED_ROWS)]
        log.warning("Set aside %d rows of the index: %s", rejected_count, examples)
    if quarantine_path:
        write_ledger(rejected_df, quarantine_path)
    return flagged_df.filter(isnull("reason")).drop(CORRUPT_RECORD_COLUMN, "reason")


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the manifest, or return an empty DataFrame if it does not exist yet."""
    if not FileSystemClient(spark).exists(path):
        return empty_frame(spark, schemas.MANIFEST_SCHEMA)
    return spark.read.schema(schemas.MANIFEST_SCHEMA).options(**READ_OPTIONS).csv(path)


def write_ledger(df: DataFrame, path: str) -> None:
    """Write an index, manifest or similar table as a single CSV file sorted by service date.

    The new file is staged and replaces the old one only when complete, so ``df`` may be derived
    from the old file, and a crash never leaves a partial file.
    """
    fs = FileSystemClient(df.sparkSession)
    with fs.staging_folder(path.rpartition("/")[0] or ".") as staging_dir:
        sorted_df = df.coalesce(1).sortWithinPartitions("service_date")
        sorted_df.write.options(**WRITE_OPTIONS).csv(staging_dir)
        [part_file] = fs.matching(staging_dir, "part-*")
        fs.move(f"{staging_dir}/{part_file}", path)
