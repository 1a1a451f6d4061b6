"""Tests for ML model accuracy (against brute force or held-out data) and reproducibility."""

from __future__ import annotations

from itertools import product
from random import Random

import numpy as np
import pytest

from railgauge.models.confidence import confidence_bands
from railgauge.models.day_profiles import cluster_days, day_profiles
from railgauge.models.duration_cutoff import duration_cutoffs
from railgauge.models.effect_classifier import classify_effects
from railgauge.models.forecast import next_day_forecast
from railgauge.models.topics import catch_all_topics
from railgauge.plans import learned
from railgauge.plans.sql import load_statement
from tests.builders import make_alert, at, day, make_hourly_row, values
from tests.comparison import run_sql
from tests.inspection import configured

DAYPART_COLUMNS = ["morning_sec", "midday_sec", "evening_sec"]


def test_duration_cutoff_matches_brute_force_optimum(build):
    rng = Random(5)
    hours = np.array(
        [rng.choice([1, 2, 3, 5, 8, 13, 40, 41, 300]) / 4 for _ in range(200)]
    )
    alerts = build.alerts(
        *(make_alert(n, end=at(0, duration)) for n, duration in enumerate(hours)),
        *(make_alert(n, effect="ALWAYS_A_DAY") for n in (0, 1)),
        make_alert(effect=None),
        make_alert(end=None),
        make_alert(end=at(0)),
    )

    def compute_split_cost(cutoff):
        groups = np.log(hours[hours < cutoff]), np.log(hours[hours >= cutoff])
        return sum(group.var() * len(group) for group in groups)

    [row] = duration_cutoffs(alerts).collect()
    is_short = hours < row.cutoff_hours
    assert compute_split_cost(row.cutoff_hours) == min(
        map(compute_split_cost, np.unique(hours)[1:])
    )
    assert (row.n, row.n_short) == (200, is_short.sum())
    assert row.short_hours == pytest.approx(np.exp(np.log(hours[is_short]).mean()))
    assert row.long_hours == pytest.approx(np.exp(np.log(hours[~is_short]).mean()))


def test_confidence_bands_approximate_exhaustive_bootstrap(build):
    delays = np.array([10.5, 40, 42, 90, 300, -20])
    weights = np.array([50, 1, 9, 20, 2, 7])
    trend = build.hourly(
        *(make_hourly_row(float(delays[n]), int(weights[n]), day(n)) for n in range(6)),
        *(make_hourly_row(5, 1, day(n), line="New") for n in range(3)),
    )
    resample_indices = np.array(list(product(range(6), repeat=6)))
    means = (delays * weights)[resample_indices].sum(axis=1) / weights[
        resample_indices
    ].sum(axis=1)

    blue_line_row, new_line_row = values(confidence_bands(trend))
    _, num_days, mean, std_error, lower_bound, upper_bound = blue_line_row
    assert (num_days, mean) == (6, pytest.approx(np.average(delays, weights=weights)))
    assert std_error == pytest.approx(means.std(), rel=0.1)
    assert np.percentile(means, 1) <= lower_bound <= np.percentile(means, 4)
    assert np.percentile(means, 96) <= upper_bound <= np.percentile(means, 99)
    assert new_line_row == ("New", 3, 5.0, None, None, None)
    assert values(confidence_bands(trend.repartition(3)))[0] == blue_line_row


def test_forecast_outperforms_running_mean_baseline(spark, sample_feeds):
    forecast_pdf = learned.next_day_delay_forecast(spark, sample_feeds).toPandas()
    mae = (
        forecast_pdf[["predicted_sec", "baseline_sec"]]
        .sub(forecast_pdf.actual_sec, axis=0)
        .abs()
        .mean()
    )
    assert mae.predicted_sec < 0.9 * mae.baseline_sec


def test_forecast_has_no_leakage_from_target_date_or_later(build):
    def run_forecast(future_delays):
        rng = Random(6)
        rows = [
            make_hourly_row(
                rng.randrange(300) if n < 0 else future_delays[n], 1, day(n), line=line
            )
            for n in range(-40, len(future_delays))
            for line in ("Blue", "Orange")
        ]
        delay_history = build.history(
            *rows, make_hourly_row(future_delays[0], line="New")
        )
        forecast_df = next_day_forecast(delay_history).where(
            f"service_date = '{day(0)}'"
        )
        return values(forecast_df, "line", "baseline_sec", "predicted_sec")

    zero_delay_forecast = run_forecast([0])
    assert zero_delay_forecast == run_forecast([3000, -500, 77])
    assert zero_delay_forecast[1] == ("New", 0.0, 0.0)


def test_classifier_is_accurate_on_held_out_alerts(spark, sample_feeds):
    predictions_pdf = learned.alert_effect_classifier(spark, sample_feeds).toPandas()
    alerts_pdf = run_sql(load_statement("alert_occurrences"), sample_feeds).to_pandas()
    test_pdf = (
        predictions_pdf[predictions_pdf.role == "test"]
        .merge(alerts_pdf)
        .drop_duplicates(["header", "effect"])
    )
    assert (test_pdf.effect == test_pdf.predicted_effect).mean() > 0.85


def test_classifier_fits_on_training_rows_only(build):
    inference_rows = [
        make_alert(3, effect=None, header="COACHES all day"),
        make_alert(4, effect="OTHER_EFFECT", header="x " * 3000 + "nothing runs"),
        make_alert(
            5, effect="STOP_MOVED", header="Coaches call elsewhere", start=at(200)
        ),
        make_alert(6, effect=None, header=""),
        make_alert(7, effect="ACCESSIBILITY_ISSUE"),
    ]
    training_rows = [
        make_alert(1),
        make_alert(2, effect="NO_SERVICE", header="Nothing runs today"),
    ]
    predictions = classify_effects(build.alerts(*training_rows, *inference_rows))
    assert values(predictions, "id", "role", "predicted_effect") == [
        (3, "unlabelled", "DETOUR"),
        (4, "unlabelled", "NO_SERVICE"),
        (5, "test", "DETOUR"),
    ]
    assert (
        values(classify_effects(build.alerts(*inference_rows)), "predicted_effect")
        == [None] * 3
    )


def test_disrupted_days_score_higher_regardless_of_partition_count(spark, sample_feeds):
    rows = values(learned.disruption_day_detector(spark, sample_feeds))
    disrupted_scores, normal_scores = (
        [row[3] for row in rows if row[2] is label] for label in (True, False)
    )
    assert len(rows) == 8 * 97
    assert (
        0
        <= min(normal_scores + disrupted_scores)
        <= max(normal_scores + disrupted_scores)
        <= 1
    )
    assert np.greater.outer(disrupted_scores, normal_scores).mean() > 0.8
    with configured(spark, "spark.sql.shuffle.partitions", "3"):
        assert values(learned.disruption_day_detector(spark, sample_feeds)) == rows


def test_missing_daypart_is_imputed_with_daily_delay(build):
    hourly_df = build.hourly(
        make_hourly_row(10, 3, hour=4),
        make_hourly_row(50, 1, hour=3),
        make_hourly_row(9, line="Red"),
    )
    assert values(day_profiles(hourly_df), *DAYPART_COLUMNS) == [(10.0, 20.0, 50.0)]


def test_each_day_is_assigned_to_nearest_centroid(spark, sample_feeds):
    clusters_pdf = learned.day_profile_clusters(spark, sample_feeds).toPandas()
    centroids = clusters_pdf.groupby("cluster")[DAYPART_COLUMNS].mean()
    distances = np.linalg.norm(
        clusters_pdf[DAYPART_COLUMNS].to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert centroids.sum(axis=1).is_monotonic_increasing
    assert (distances.argmin(axis=1) == clusters_pdf.cluster).all()


@pytest.mark.parametrize(
    "delays", [[], [7.1], [7.1] * 3 + [9], [0] * 300 + [0.1, 0.2, 3000]]
)
def test_cluster_count_is_capped_by_distinct_profile_count(build, delays):
    hourly_df = build.hourly(
        *(make_hourly_row(delay, 1, day(n)) for n, delay in enumerate(delays))
    )
    actual = set(
        values(cluster_days(day_profiles(hourly_df)), "cluster", "morning_sec")
    )
    assert actual == set(enumerate(sorted(set(delays))))


def test_topics_group_by_incident_and_ignore_location_and_cause(build):
    incident_weights = {
        "speed limit applies": 3,
        "parking deck shut": 2,
        "lifts stand still": 1,
    }
    alerts = [
        make_alert(
            effect="OTHER_EFFECT", header=f"{location}: {incident} owing to {cause}."
        )
        for incident, weight in incident_weights.items()
        for location in ("Arden", "Brook", "Cliff", "Dale")
        for cause in ("ice", "repairs", "flooding") * weight
    ]
    null_header_alert = make_alert(effect="UNKNOWN_EFFECT", header=None)
    topics = catch_all_topics(build.alerts(*alerts, null_header_alert, make_alert()))
    assert values(topics, "topic", "name", "occurrences") == [
        (1, "speed limit applies", 36),
        (2, "parking deck shut", 24),
        (3, "lifts stand still", 12),
        (4, "(no wording)", 1),
    ]


@pytest.mark.parametrize(
    "headers",
    [[], [None], ["ALL IN CAPITALS"], ["one", "two words"], ["ice fog", "fog ice"]],
)
def test_topics_handle_empty_and_minimal_input(build, headers):
    alerts = build.alerts(
        *(make_alert(effect="OTHER_EFFECT", header=header) for header in headers)
    )
    assert sum(values(catch_all_topics(alerts), "occurrences")) == len(headers)


def test_detects_topic_with_rare_terms_in_large_vocabulary(build):
    locations = [
        "".join(letters).title() for letters in product("bcdfghjklmnpqrstvwx", repeat=3)
    ]
    headers = [
        f"{location}: speed limit applies for {n} minutes"
        for location in locations
        for n in "123"
    ]
    headers += [f"Zither recital delays {number} trains" for number in (1, 2)]
    alerts = build.alerts(
        *(make_alert(effect="OTHER_EFFECT", header=header) for header in headers)
    )
    assert len(locations) > 6000
    assert values(catch_all_topics(alerts), "occurrences", "name") == [
        (2, "zither recital delays trains"),
        (3 * len(locations), "speed limit applies for minutes"),
    ]


def test_assigns_topics_regardless_of_header_case(build):
    headers = (
        ["SPEED LIMIT APPLIES"] * 5 + ["Parking Deck Shut"] * 5 + ["lifts stand still"]
    )
    alerts = build.alerts(
        *(make_alert(effect="OTHER_EFFECT", header=header) for header in headers)
    )
    assert values(catch_all_topics(alerts), "name", "occurrences") == [
        ("lifts stand still", 1),
        ("parking deck shut", 5),
        ("speed limit applies", 5),
    ]


@pytest.mark.parametrize("recase", [str, str.lower, str.upper, str.title])
def test_topics_with_shared_terms_stay_distinct_regardless_of_case(build, recase):
    incident_counts = {"plans change": 2, "change trains": 3, "trains turn back": 4}
    locations = [
        "Old Arden Mill",
        "Upper Brook Quay",
        "Old Arden Mill Yard",
        "Upper Brook Quay East",
    ]
    headers = [
        recase(f"Red Line: {incident} at {location} owing to ice. Times may change.")
        for incident, count in incident_counts.items()
        for location in locations[:count]
    ]
    alerts = build.alerts(
        *(make_alert(effect="OTHER_EFFECT", header=header) for header in headers)
    )
    assert (
        dict(values(catch_all_topics(alerts), "name", "occurrences")) == incident_counts
    )
