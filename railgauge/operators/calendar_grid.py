"""Build a week-by-weekday calendar grid of each line's year, ready for plotting."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    lag,
    lit,
    lower,
    monthname,
    row_number,
)

from railgauge.functions.dates import (
    explode_date_range,
    month_start,
    week_start,
    weekday,
)
from railgauge.functions.display import text_or
from railgauge.operators.history import History
from railgauge.operators.status import expand_ranges


def get_series_date_range(history: History) -> DataFrame:
    """Return the first and last date of each line's series, across both directions."""
    return (
        history.within(history.series_window)
        .groupBy("line")
        .agg(
            F.min("service_date").alias("first_date"),
            F.max("service_date").alias("last_date"),
        )
    )


def build_calendar_grid(history: History) -> DataFrame:
    """Build one cell per date of each line's series, padded so that the grid starts on a Sunday."""
    first_sunday = week_start("first_date")
    return (
        get_series_date_range(history)
        .withColumn("date", explode_date_range(first_sunday, col("last_date")))
        .select(
            "line",
            "date",
            (datediff("date", first_sunday) / 7).cast("int").alias("week_index"),
            weekday("date").alias("weekday"),
            (col("date") >= col("first_date")).alias("in_range"),
        )
    )


def build_disruption_calendar(history: History, line_ranges: DataFrame) -> DataFrame:
    """Join each grid cell to the effect and reason of the period it falls in."""
    return build_calendar_grid(history).join(
        expand_ranges(line_ranges, "date"), ["line", "date"], "left"
    )


def build_month_markers(history: History) -> DataFrame:
    """Return month labels for the first week and for each week that begins in a new month."""
    previous_month = lag("month").over(Window.partitionBy("line").orderBy("week_index"))
    return (
        build_calendar_grid(history)
        .filter("in_range")
        .groupBy("line", "week_index")
        .agg(month_start(F.min("date")).alias("month"))
        .withColumn("previous_month", previous_month)
        .filter(~col("month").eqNullSafe(col("previous_month")))
        .select("line", "week_index", monthname("month").alias("label"))
    )


def build_legend(line_ranges: DataFrame, effect_labels: DataFrame) -> DataFrame:
    """Return each line's distinct disruption effects, numbered alphabetically by label."""
    label_window = Window.partitionBy("line").orderBy(lower("label"), "effect")
    return (
        line_ranges.select("line", "effect")
        .distinct()
        .join(effect_labels, "effect", "left")
        .select(
            "line",
            "effect",
            text_or(col("label"), col("effect")).alias("label"),
            coalesce("description", lit("")).alias("description"),
        )
        .withColumn("position", row_number().over(label_window))
    )
