"""Map the alert snapshot archive to this package's short column names."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, convert_timezone, lit

from railgauge.sources.schemas import ALERT_ARCHIVE_COLUMNS


@dataclass(frozen=True)
class ArchiveFormat:
    """The format of a publisher's alert archive.

    For archives that store UTC instants rather than local times, set ``instants_in`` to the
    time zone they should be converted to.
    """

    instants_in: str | None = None

    @property
    def schema(self) -> str:
        """DDL schema of the ten columns used. Source names may use a dot for any underscore."""
        return ", ".join(
            f"{_flatten_column_name(name)} {dtype}"
            for name, dtype, _ in ALERT_ARCHIVE_COLUMNS
        )

    def snapshots(self, archive_df: DataFrame) -> DataFrame:
        columns = [
            self._value(name, dtype).alias(alias)
            for name, dtype, alias in ALERT_ARCHIVE_COLUMNS
        ]
        return archive_df.select(columns)

    def _value(self, name: str, dtype: str) -> Column:
        column = col(_flatten_column_name(name))
        if dtype == "timestamp_ntz" and self.instants_in:
            return convert_timezone(lit("UTC"), lit(self.instants_in), column)
        return column


def _flatten_column_name(name: str) -> str:
    return name.replace(".", "_")
