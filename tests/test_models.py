"""Tests for the ML models, evaluated on held-out rows or injected anomalies."""

import random

import numpy as np
import pytest

from milepost.plans import models
from tests.support import (
    assert_same_rows,
    link,
    profile,
    query,
    read_rows,
    collect_tuples,
    trip,
    write_tables,
)

GROUPS = ["pv", "pt", "active"]


def test_mode_choice_beats_mode_share_baseline_on_future_trips(spark, sample_root):
    labels = [
        group
        for (group,) in query(
            sample_root, "SELECT mode_group FROM trips WHERE scenario = 'base-ref'"
        )
    ]
    base_shares = {
        group: labels.count(group) / sum(map(labels.count, GROUPS)) for group in GROUPS
    }
    rows = models.mode_choice_model(spark, sample_root).collect()
    log_loss = -np.mean(np.log([row[f"p_{row.mode_group}"] for row in rows]))
    assert log_loss <= -0.8 * np.mean(
        np.log([base_shares[row.mode_group] for row in rows])
    )


def test_trip_time_model_beats_median_baseline_on_future_trips(spark, sample_root):
    [(median,)] = query(
        sample_root, "SELECT median(duration) FROM trips WHERE scenario = 'base-ref'"
    )
    actual, predicted = np.array(
        [row[2:] for row in collect_tuples(models.trip_time_model(spark, sample_root))]
    ).T
    assert np.median(abs(actual - predicted)) <= 0.4 * np.median(abs(actual - median))


def test_raises_when_fit_does_not_converge(spark, awkward_root, monkeypatch):
    monkeypatch.setattr("milepost.operators.models._UNTIL_SETTLED", {"maxIter": 2})
    for job in (models.mode_choice_model, models.trip_time_model):
        with pytest.raises(ArithmeticError, match="not converged in 2 iterations"):
            job(spark, awkward_root)


@pytest.mark.parametrize(
    ("job", "observed", "answers"),
    [
        (
            models.mode_choice_model,
            "mode_group",
            {"longest_distance_mode": {"car": "bus", "bus": "walk"}},
        ),
        (
            models.trip_time_model,
            "longest_distance_mode, duration",
            {"trav_time": {"0:15:00": "9:00:00"}},
        ),
    ],
)
def test_predicts_all_edge_case_trips_without_label_leakage(
    spark, awkward_root, tmp_path, job, observed, answers
):
    condition = "mode_group <> 'freight'" if job is models.mode_choice_model else "true"
    sql = f"SELECT trip_id, {observed} FROM trips WHERE scenario = 'future-ref' AND {condition}"
    expected = query(awkward_root, sql)
    num_cols = len(expected[0])
    rows = collect_tuples(job(spark, awkward_root))
    predictions = np.array([row[num_cols:] for row in rows])
    assert_same_rows([row[:num_cols] for row in rows], expected)
    assert np.isfinite(predictions).all() and (predictions >= 0).all()

    trips = read_rows(awkward_root, "joined_trips")
    for row in (row for row in trips if row["scenario"] == "future-ref"):
        row.update(
            {
                column: replacements.get(row[column], row[column])
                for column, replacements in answers.items()
            }
        )
    new_predictions = [
        row[num_cols:]
        for row in collect_tuples(
            job(spark, write_tables(tmp_path, joined_trips=trips))
        )
    ]
    assert np.sort(new_predictions, axis=0) == pytest.approx(
        np.sort(predictions, axis=0), rel=1e-3
    )


def test_mode_group_unseen_in_training_has_nonzero_probability(spark, tmp_path):
    root = write_tables(
        tmp_path,
        joined_trips=[trip()] * 5
        + [trip(mode="bus", start="New", scenario="future-ref")],
    )
    [row] = models.mode_choice_model(spark, root).collect()
    assert row.p_pv > row.p_pt > 0 and sum(row[2:]) == pytest.approx(1)


def test_raises_when_base_scenario_has_no_trips(spark, tmp_path):
    with pytest.raises(ValueError, match="no trips to learn from"):
        models.trip_time_model(
            spark, write_tables(tmp_path, joined_trips=[trip(scenario="future-ref")])
        )


def run_profile_clustering(spark, root):
    """Run the clustering job, check its daily totals, and return its rows and their hourly volume shares."""
    sql = """SELECT scenario, id, list(total ORDER BY hour) FROM (
        SELECT scenario, id, hour, sum(greatest(volume, 0)) AS total
        FROM (SELECT *, unnest(range(24)) AS hour, unnest(v) AS volume FROM volumes WHERE mode = 'pv') GROUP BY ALL
    ) GROUP BY ALL HAVING sum(total) > 0"""
    volumes = {row[:2]: np.array(row[2]) for row in query(root, sql)}
    rows = models.link_profile_clusters(spark, root).collect()
    assert_same_rows(
        [row[:3] for row in rows],
        [(*key, float(hourly.sum())) for key, hourly in volumes.items()],
    )
    return rows, np.array([volumes[row[:2]] / row.daily_volume for row in rows])


def test_cluster_distance_is_measured_to_centroid(spark, awkward_root):
    rows, profiles = run_profile_clustering(spark, awkward_root)
    clusters = np.array([row.cluster for row in rows])
    centroids = np.array(
        [profiles[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    assert set(clusters) == {0, 1, 2, 3}
    assert [row.distance for row in rows] == pytest.approx(
        np.linalg.norm(profiles - centroids[clusters], axis=1)
    )


def test_four_clusters_explain_at_least_35_percent_of_variance(spark, sample_root):
    rows, profiles = run_profile_clustering(spark, sample_root)
    assert (
        sum(row.distance**2 for row in rows)
        <= 0.65 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    )


def test_detects_injected_anomalies_without_flagging_normal_links(spark, tmp_path):
    rng = random.Random(5)
    # Each synthetic anomaly overrides a normal link's attributes, volumes and travel times, in that order.
    anomalies = {
        "gridlock": ({}, {}, {"h17": 9000}),
        "too_fast": ({"length": 20000}, {}, {}),
        "too_slow": ({"length": 20}, {}, {}),
        "overloaded": ({"capacity": 5}, {}, {}),
        "volume_spike": ({"capacity": 5000}, {"h3": 450}, {}),
        "unusual_day": (
            {"capacity": 1300},
            {f"h{hour}": 0 if hour < 6 else 133 for hour in range(24)},
            {},
        ),
        "missing_hours": ({}, {f"h{hour}": None for hour in range(12)}, {}),
        "no_length": ({"length": None}, {}, {}),
        "no_capacity": ({"capacity": 0}, {}, {}),
    }
    cases = {**anomalies, **{f"ordinary {i}": ({}, {}, {}) for i in range(200)}}

    def make_hourly_values(mean):
        return {f"h{hour}": mean * rng.uniform(0.9, 1.1) for hour in range(24)}

    root = write_tables(
        tmp_path,
        link_table=[
            link(name, capacity=1000) | overrides
            for name, (overrides, _, _) in cases.items()
        ],
        link_volumes=[
            profile(name, **make_hourly_values(100) | overrides)
            for name, (_, overrides, _) in cases.items()
        ],
        link_times=[
            profile(name, **make_hourly_values(70) | overrides)
            for name, (_, _, overrides) in cases.items()
        ],
    )
    detected = {
        (row.link_id, row.finding): row.hour
        for row in models.link_profile_anomalies(spark, root).collect()
    }
    assert (
        {name for name, _ in detected}
        == {name for name, finding in detected if name == finding}
        == set(anomalies)
    )
    assert (
        detected["gridlock", "gridlock"],
        detected["volume_spike", "volume_spike"],
    ) == (17, 3)
    assert ("missing_hours", "unusual_day") not in detected


def test_edge_case_findings_are_unique_and_include_all_missing_capacities(
    spark, awkward_root
):
    rows = models.link_profile_anomalies(spark, awkward_root, least_score=1).collect()
    sql = """SELECT scenario, mode, id FROM loaded GROUP BY ALL
    HAVING max(list_max(v)) > 0 AND coalesce(max(capacity), 0) <= 0"""
    assert_same_rows(
        [row[:3] for row in rows if row.finding == "no_capacity"],
        query(awkward_root, sql),
    )
    assert len({row[:4] for row in rows}) == len(rows)
    scored_rows = [row for row in rows if row.score is not None]
    assert scored_rows and all(
        1 <= row.score < np.inf and row.observed > row.usual for row in scored_rows
    )
