"""Roll up historical hourly delay summaries into report metrics.

Summaries do not retain raw delays, so rollups are means of the hourly percentiles weighted by
arrival count. They are not pooled percentiles.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from datetime import date
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_sub,
    desc,
    least,
    lit,
    row_number,
    struct,
    when,
)

from railgauge.functions.arithmetic import floor_div, nearest_div, to_tenths
from railgauge.functions.dates import date_from_number, explode_date_range
from railgauge.functions.lines import is_reported_line
from railgauge.operators.delays import hourly_delay_summary
from railgauge.scratch import checkpoint
from railgauge.settings import DEFAULTS, EMPTY_DATE_RANGE, DateRange, Settings

SERIES_KEY = ["line", "route_id", "direction_id", "service_date"]

# Returns all rows for the requested dates. The result may also include other dates.
RowLoader = Callable[[Collection[date]], DataFrame]

_FIRST_PROBE_DAYS = 16
_MIN_TREND_POINTS = 4
_FLAT_TREND_SEC = 6


def collect_service_dates(df: DataFrame) -> set[date]:
    """Collect the distinct service dates to the driver."""
    return {row[0] for row in df.select("service_date").distinct().collect()}


def get_date_range(df: DataFrame) -> DateRange:
    """Return the earliest and latest service date."""
    first, last = df.agg(F.min("service_date"), F.max("service_date")).first()
    return EMPTY_DATE_RANGE if first is None else DateRange(first, last)


def search_date_range(
    load_rows: RowLoader, bounds: DateRange, lead_days: int = 0
) -> DateRange:
    """Like ``get_date_range``, for rows that are expensive to compute and lie within ``bounds``.

    Runs an exponential search inwards from both bounds to avoid reading the dates in between. Also
    prefetches ``lead_days`` days before the tail probe, for callers that will read them next.
    """
    day = col("service_date")
    first = last = None
    probe_days = 0
    while not (first and last) and probe_days < bounds.days:
        probe_days = min(bounds.days, max(_FIRST_PROBE_DAYS, probe_days * 4))
        in_head = lit(not first) & (day < date_add(lit(bounds.first), probe_days))
        in_tail = lit(not last) & (day > date_sub(lit(bounds.last), probe_days))
        bound_aggs = F.min(when(in_head, day)), F.max(when(in_tail, day))
        dates = [] if first else bounds.dates()[:probe_days]
        dates += (
            []
            if last
            else DateRange.ending(bounds.last, probe_days + lead_days).dates()
        )
        earliest, latest = (
            load_rows(dates).filter(in_head | in_tail).agg(*bound_aggs).first()
        )
        first, last = first or earliest, last or latest
    return DateRange(first, last) if first else EMPTY_DATE_RANGE


def weight_percentiles(hourly: DataFrame) -> DataFrame:
    """Convert each percentile to tenths of a second weighted by ``n``, so that sums are exact."""
    return hourly.withColumns(
        {
            "p50_weight": to_tenths(col("delay_p50_sec")) * col("n"),
            "p90_weight": to_tenths(col("delay_p90_sec")) * col("n"),
        }
    ).drop("delay_p50_sec", "delay_p90_sec")


def compute_weighted_delay(
    weights: DataFrame, keys: Sequence[str], *aggs: Column
) -> DataFrame:
    """Average ``weight_percentiles`` rows per group to one decimal, adding any extra ``aggs``."""
    return weights.groupBy(*keys).agg(
        (nearest_div(F.sum("p50_weight"), F.sum("n")) / 10).alias("delay_p50_sec"),
        (nearest_div(F.sum("p90_weight"), F.sum("n")) / 10).alias("delay_p90_sec"),
        F.sum("n").alias("n"),
        *aggs,
    )


@dataclass(frozen=True)
class ReportWindows:
    """Report windows anchored to the latest date in the history, not the current date."""

    span: DateRange
    settings: Settings

    @property
    def as_of(self) -> date:
        return self.span.last

    @property
    def overview_window(self) -> DateRange:
        """``as_of`` and the ``overview_days`` before it."""
        return DateRange.ending(self.as_of, self.settings.overview_days + 1)

    @property
    def series_window(self) -> DateRange:
        """``as_of`` and the ``detail_days`` before it."""
        return DateRange.ending(self.as_of, self.settings.detail_days + 1)

    @property
    def availability_window(self) -> DateRange:
        """The last ``detail_days`` dates, or the whole history if that is shorter."""
        return DateRange.ending(
            self.as_of, min(self.settings.detail_days, self.span.days)
        )


@dataclass(frozen=True)
class History(ReportWindows):
    """The dates with delay data for each reported line, which are sufficient to compute status."""

    daily: DataFrame
    # Earlier dates were not loaded and only contribute to ``span``.
    held_from: date = date.min

    @classmethod
    def of(
        cls, df: DataFrame, settings: Settings = DEFAULTS, span: DateRange | None = None
    ) -> Self:
        """Build a history in one scan, checkpointing a few rows per line and day for later use."""
        daily = checkpoint(cls._per_day(df.filter(is_reported_line(settings))))
        return cls(span or get_date_range(daily), settings, daily)

    @staticmethod
    def _per_day(df: DataFrame) -> DataFrame:
        return df.select("line", "service_date").distinct()

    def within(self, window: DateRange) -> DataFrame:
        if window.first < self.held_from:
            raise ValueError(f"This history holds no days before {self.held_from}.")
        return self.daily.filter(col("service_date").between(*window))


class DelayHistory(History):
    """A history of hourly summaries, with their weights summed per line, direction and day."""

    @staticmethod
    def _per_day(df: DataFrame) -> DataFrame:
        totals = [F.sum(name).alias(name) for name in ("p50_weight", "p90_weight", "n")]
        return weight_percentiles(df).groupBy(SERIES_KEY).agg(*totals)


def find_report_windows(
    load_delays: RowLoader, calendar: DataFrame, settings: Settings = DEFAULTS
) -> ReportWindows:
    """Determine the report windows by reading only the first and last few dates of raw delays."""
    scheduled_dates = calendar.select(
        date_from_number(col("service_date")).alias("service_date")
    )
    span = search_date_range(
        lambda dates: load_delays(dates).filter(is_reported_line(settings)),
        get_date_range(scheduled_dates),
        lead_days=settings.overview_days,
    )
    return ReportWindows(span, settings)


def load_overview_delays(load_delays: RowLoader, windows: ReportWindows) -> DataFrame:
    """Load the delays within the overview window."""
    window = windows.overview_window
    return load_delays(window.dates()).filter(col("service_date").between(*window))


def build_overview_history(delays: DataFrame, windows: ReportWindows) -> DelayHistory:
    """Build a history from ``load_overview_delays`` output, without summarizing older dates."""
    history = DelayHistory.of(
        hourly_delay_summary(delays), windows.settings, windows.span
    )
    return replace(history, held_from=windows.overview_window.first)


def compute_recent_delay(history: DelayHistory) -> DataFrame:
    """Compute each line's weighted delay and arrival count over the overview window."""
    weighted_delay = compute_weighted_delay(
        history.within(history.overview_window), ["line"]
    )
    return weighted_delay.withColumnRenamed("n", "n_observations")


def compute_daily_delay(history: DelayHistory, window: DateRange) -> DataFrame:
    """Compute each line's weighted p50 delay per day. Days without arrivals are omitted."""
    weighted_delay = compute_weighted_delay(
        history.within(window), ["line", "service_date"]
    )
    return weighted_delay.drop("delay_p90_sec")


def compute_daily_delay_trend(history: DelayHistory) -> DataFrame:
    """Apply ``compute_daily_delay`` to the overview window."""
    return compute_daily_delay(history, history.overview_window)


def direction_delay_series(history: DelayHistory) -> DataFrame:
    """Return a year of daily delays per line and direction, unsmoothed to preserve spikes."""
    return compute_weighted_delay(
        history.within(history.series_window), SERIES_KEY
    ).drop("n")


def diff_delay_series(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the points ``added``, ``removed`` or ``revised`` between two delay series."""
    metrics = struct("delay_p50_sec", "delay_p90_sec")
    old, new = col("old"), col("new")
    change = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("revised")
    )
    return (
        before.select(*SERIES_KEY, metrics.alias("old"))
        .join(after.select(*SERIES_KEY, metrics.alias("new")), SERIES_KEY, "full")
        .filter(~old.eqNullSafe(new))
        .select(
            *SERIES_KEY,
            change.alias("change"),
            old["delay_p50_sec"].alias("p50_before_sec"),
            old["delay_p90_sec"].alias("p90_before_sec"),
            "new.*",
        )
    )


def compute_trend_change(trend: DataFrame) -> DataFrame:
    """Compare the later half of each line's daily delays with the earlier half.

    Day-over-day changes are mostly noise. For an odd count, the later half gets the extra day.
    """
    window = Window.partitionBy("line")
    is_early = row_number().over(window.orderBy("service_date")) * 2 <= count("*").over(
        window
    )
    delay_tenths = to_tenths(col("delay_p50_sec"))
    half_totals = (
        trend.withColumn("is_early", is_early)
        .groupBy("line")
        .agg(
            count("*").alias("points"),
            F.sum(when(col("is_early"), delay_tenths)).alias("early_total"),
            F.sum(when(~col("is_early"), delay_tenths)).alias("late_total"),
        )
    )
    n_early = floor_div(col("points"), 2)
    n_late = col("points") - n_early
    difference = col("late_total") * n_early - col("early_total") * n_late
    delta = when(
        col("points") >= _MIN_TREND_POINTS, difference / (n_early * n_late * 10)
    )
    trend_label = (
        when(F.abs(delta) < _FLAT_TREND_SEC, "flat")
        .when(delta > 0, "worse")
        .when(delta < 0, "better")
    )
    return half_totals.select(
        "line",
        "points",
        delta.alias("delta_sec"),
        trend_label.alias("trend"),
        (F.abs(delta) / 60).alias("change_min"),
    )


def build_rolling_line_overview(history: DelayHistory) -> DataFrame:
    """Compute the overview delays and line rankings as of each historical date."""
    last_date = least(
        date_add("service_date", history.settings.overview_days), lit(history.as_of)
    )
    exploded = history.daily.withColumn(
        "date", explode_date_range(col("service_date"), last_date)
    )
    rank_window = Window.partitionBy("date").orderBy(desc("delay_p50_sec"), "line")
    return (
        compute_weighted_delay(exploded, ["date", "line"])
        .withColumnRenamed("n", "n_observations")
        .withColumn("rank", row_number().over(rank_window))
    )
