"""Check the network, demand and model jobs against hand-computed results for rows with ties, nulls and duplicates."""

import math

import pytest

from milepost.operators.comparison import spread_between_scenarios
from milepost.plans import audits, changes, demand, indicators, models, network, tracing
from tests.support import (
    assert_same_rows,
    link,
    profile,
    collect_tuples,
    trip,
    write_tables,
    zone,
)

BASE, FUTURE = "base-ref", "future-ref"


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: job(spark, write_tables(tmp_path, **tables))


def test_link_vehicle_km_sums_to_reported_totals(spark, tmp_path):
    root = write_tables(
        tmp_path,
        link_table=[link("a", length=2000), link("b", "B", length=500)],
        link_volumes=[profile("a", h7=10), profile("b", h7=4, h8=None)],
        link_times=[profile("a")] * 3,
    )
    report_df = indicators.vehicle_km(spark, root).filter(
        "boundaries = 'sa2' AND time_period = 'Daily'"
    )
    assert dict(collect_tuples(report_df.select("region", "value"))) == {
        "A": 60,
        "B": 2,
    }
    assert dict(
        collect_tuples(
            tracing.link_vehicle_km(spark, root).groupBy("id").sum("vehicle_km")
        )
    ) == {"a": 60, "b": 2}


def test_congestion_intervals(run):
    intervals_df = run(
        network.congestion_spells,
        link_table=[link("a"), link("a", capacity=200), link("closed", capacity=0)],
        link_volumes=[
            profile("a", h0=90, h7=81, h8=120, h9=80, h10=85, h11=math.nan, h23=95),
            profile("a", h6=100, h7=None),
            profile("a", "bus", every_hour=500),
            profile("closed", every_hour=5),
        ],
    )
    expected = [(0, 0, 1, 0.9), (6, 8, 3, 1.2), (10, 10, 1, 0.85), (23, 23, 1, 0.95)]
    assert_same_rows(
        collect_tuples(intervals_df), [(BASE, "a", *interval) for interval in expected]
    )


def test_mixed_traffic_congestion(run):
    congestion_df = run(
        network.mixed_traffic_congestion,
        link_table=[
            link("a"),
            link("a"),
            link("b", length=500),
            link("idle", length=250),
            link("x", capacity=0),
        ],
        link_volumes=[
            *(
                profile("a", mode, h7=volume)
                for mode, volume in [("pv", 160), ("pv", 90), ("bus", 40), ("rail", 99)]
            ),
            profile("b", h7=100, h8=100),
            profile("b", "freight", h8=1),
        ],
    )
    expected = [
        (BASE, "North", "AM", 0.8, 2.75, 2.5, 0.5),
        (BASE, "North", "AM", 1.0, 2.75, 0.5, 0.0),
    ]
    assert_same_rows(collect_tuples(congestion_df.filter("period = 'AM'")), expected)


def test_speeds_and_delay(run):
    speeds_df = run(
        network.network_speeds_and_delay,
        link_table=[link("a", None, 2000), link("dot", None, 0)],
        link_volumes=[profile("a", h7=10, h8=20, h9=5), profile("dot", h7=10)],
        link_times=[profile("a", h3=72, h7=360, h8=180, h9=None)] * 2
        + [profile("dot", every_hour=9)],
    )
    expected = [
        (BASE, "pv", None, period, 120.0, 4.0, 2.8, 30.0) for period in ("AM", "Daily")
    ]
    assert_same_rows(collect_tuples(speeds_df), expected)


def test_transit_occupancy(run):
    occupancy_df = run(
        network.transit_occupancy,
        link_table=[link("a", length=2000)],
        link_volumes=[profile("a", "bus", h7=2, h8=4, h9=1)],
        link_passengers=[
            profile("a", "bus", None, h7=60, h8=0, h10=9),
            profile("a", "bus", math.nan, h8=40),
        ],
    )
    expected = [
        (BASE, "bus", "North", period, 20.0, 200.0, 10.0, 30.0)
        for period in ("AM", "Daily")
    ]
    assert_same_rows(collect_tuples(occupancy_df), expected)


def test_regional_peak_hours(run):
    peaks_df = run(
        network.regional_peak_hours,
        link_table=[
            link("a"),
            link("a"),
            link("b"),
            link("quiet", "Q"),
            link("nowhere", None),
        ],
        link_volumes=[
            profile("a", h18=20, h3=None),
            profile("b", h20=40, h7=20),
            profile("quiet"),
            profile("nowhere"),
        ],
    )
    assert collect_tuples(peaks_df) == [(BASE, "pv", "A", 18, "PM", 40, 100, 0.4)]


def test_home_based_tours(run):
    trips = [
        trip("07:00:00", purpose="education", metres=1999.9),
        trip("09:00:00"),
        trip("17:00:00", purpose="home"),
        trip("17:00:00", purpose="home"),
        trip("17:0:0", "01:00:00", purpose="shop"),
        trip("25:00:00", purpose=None),
    ]
    tours_df = run(
        demand.home_based_tours,
        joined_trips=[*trips, trip("07:15"), trip(person="hgv-1")],
    )
    expected = [
        (1, 5, 5.999, 25200, 64800, True, "work"),
        (2, 1, 1.0, 90000, 90600, False, "other"),
    ]
    assert_same_rows(
        collect_tuples(tours_df), [(BASE, "p", *tour) for tour in expected]
    )


def test_trip_chain_breaks(run):
    broken_chain = [
        trip(),
        trip(),
        trip("08:10:00", start="B", end="C"),
        trip("08:15:00", start="c", end=None),
        trip("9:00:00"),
    ]
    valid_chain = [trip(person="tidy"), trip("08:10:00", start="B", person="tidy")]
    assert collect_tuples(
        run(demand.trip_chain_breaks, joined_trips=broken_chain + valid_chain)
    ) == [(BASE, "p", 4, 1, 1)]


def test_trips_in_progress(run):
    trips = [trip("08:00:00", "00:30:00")] * 2 + [
        trip("08:01:00", "00:14:01"),
        trip("08:15:00", "00:00:00"),
    ]
    in_progress_df = run(
        demand.trips_under_way, joined_trips=[*trips, trip("23:59:00", mode="taxi")]
    )
    expected = [("pv", 28800, 2), ("pv", 29700, 3), (None, 86400, 1)]
    assert_same_rows(
        collect_tuples(in_progress_df), [(BASE, "North", *row) for row in expected]
    )


def test_mode_shift_matrix(run):
    base_trips = [
        trip(trip_id=trip_id)
        for trip_id in ("a", "b", "c", "d", "twice", "twice", None, "gone")
    ]
    future_by_id = {
        "a": ("bus", "0:15:0"),
        "b": ("rail", "0:9:0"),
        "c": ("taxi", "0:10:0"),
        "d": ("car", "0:5:0"),
    }
    future_by_id |= dict.fromkeys(["twice", None], ("bus", "1:0:0"))
    future_trips = [
        trip(duration=duration, mode=mode, trip_id=trip_id, scenario=FUTURE)
        for trip_id, (mode, duration) in future_by_id.items()
    ]
    expected = [
        ("pv", "pt", 2, 0.5, 120.0),
        ("pv", None, 1, 0.25, 0.0),
        ("pv", "pv", 1, 0.25, -300.0),
    ]
    assert_same_rows(
        collect_tuples(
            run(changes.mode_shift_matrix, joined_trips=base_trips + future_trips)
        ),
        expected,
    )


def test_link_volume_changes(run):
    volumes = [
        profile("a", h7=100),
        profile("a", h7=60, h8=None),
        profile("a", h7=150, h8=150, scenario=FUTURE),
    ]
    volumes += [
        profile("new", h8=16, scenario=FUTURE),
        profile("idle"),
        profile("other", scenario="toll-trial"),
    ]
    changes_df = (
        run(changes.link_volume_changes, link_volumes=volumes)
        .filter("period = 'AM'")
        .drop("mode", "period")
    )
    assert sorted(collect_tuples(changes_df)) == [
        ("a", 50, 150, 100, 10),
        ("idle", 0, 0, 0, None),
        ("new", 0, 8, 8, 4),
    ]


def test_link_join_audit(run):
    audit_df = run(
        audits.link_join_audit,
        link_table=[link("a"), link("a"), link("b"), link("c")],
        link_volumes=[
            profile("a"),
            profile("b"),
            profile("stray"),
            profile("stray"),
            profile("c", "bus"),
        ],
        link_times=[profile("a")] * 3 + [profile("c", "bus"), profile("b", "bus")],
    )
    assert sorted(collect_tuples(audit_df)) == [
        (BASE, "bus", 1, 0, 2, 0, 1, 0, 1),
        (BASE, "pv", 4, 1, 1, 1, None, 1, 7),
    ]


@pytest.mark.parametrize("step", [1.0, 1e-7])
def test_volume_delay_fit_recovers_parameters_even_with_near_identical_volumes(
    run, step
):
    volumes = {str(n): 180 + n * step for n in range(40)}
    fit_df = run(
        models.volume_delay_fit,
        link_table=[link(link_id) for link_id in [*volumes, "0", "1"]],
        link_volumes=[
            profile(link_id, h8=volume, h9=49) for link_id, volume in volumes.items()
        ],
        link_times=[
            profile(link_id, h3=60, h8=60 + 9 * (volume / 100) ** 4, h9=99)
            for link_id, volume in volumes.items()
        ],
    )
    assert collect_tuples(fit_df) == [
        (BASE, "North", 42, pytest.approx(0.15, rel=1e-5), pytest.approx(4, rel=1e-5))
    ]


def test_volume_delay_fit_weights_duplicate_rows_and_requires_varying_volumes(run):
    # On a log2 scale, North has the points (-1, 0), (0, 0), (0, 2) and (1, 4), ten times each.
    fit_df = run(
        models.volume_delay_fit,
        link_table=[link(link_id) for link_id in "abc" * 10]
        + [link("a", regional_council="Flat")] * 30,
        link_volumes=[profile("a", h8=50), profile("b", h8=100), profile("c", h8=200)],
        link_times=[
            profile(link_id, h3=10, h8=seconds)
            for link_id, seconds in zip("abbc", (20, 20, 50, 170))
        ],
    )
    assert_same_rows(
        collect_tuples(fit_df),
        [(BASE, "North", 40, 2**1.5, 2.0), (BASE, "Flat", 30, None, None)],
    )


def test_trip_generation_model(run):
    workers = [
        {"sa2": code, "labour_force_status": "part_time"} for code in (2, 3, 3, 99)
    ]
    fit_df = run(
        models.trip_generation_model,
        sa2_areas=[
            zone(0, "Old name", code=1),
            zone(1, "A"),
            zone(2, "B"),
            zone(3, "C"),
        ],
        synthetic_persons=[{"sa2": 1, "labour_force_status": "Full_time"}, *workers],
        joined_trips=[trip(start=name) for name in "ABCCCC"]
        + [trip(person="hgv"), trip(purpose="education")],
    )
    work = [("A", 0, 1, 1.5, 0.5), ("B", 1, 1, 1.5, 2.0), ("C", 2, 4, 1.5, 3.5)]
    education = [(name, 0, int(name == "A"), None, None) for name in "ABC"]
    assert_same_rows(
        collect_tuples(fit_df),
        [(BASE, "work", *row) for row in work]
        + [(BASE, "education", *row) for row in education],
    )


def test_rule_of_half_gives_new_trips_half_weight_and_is_symmetric(spark, tmp_path):
    base_trips = [
        *[trip(duration="01:00:00")] * 2,
        trip("25:00:00", "00:15:00"),
        trip(end=None),
        trip(start=None),
    ]
    future_trips = [
        *[trip(duration="00:30:00")] * 4,
        trip("26:00:00", "00:30:00"),
        trip(duration="09:00:00", end=None),
    ]
    root = write_tables(
        tmp_path,
        joined_trips=base_trips
        + [row | {"scenario": FUTURE} for row in [*future_trips, trip(end="C")]],
    )
    benefits = collect_tuples(changes.travel_time_benefits(spark, root))
    assert_same_rows(
        benefits, [("A", "pv", 4, 7, 8, 1.5, 0.25), (None, "pv", 1, 0, 0, 0.0, 0.0)]
    )
    swapped_benefits = collect_tuples(
        changes.travel_time_benefits(spark, root, base=FUTURE, future=BASE)
    )
    assert_same_rows(
        swapped_benefits,
        [("A", "pv", 7, 4, 8, 0.25, 1.5), (None, "pv", 0, 1, 0, 0.0, 0.0)],
    )


def test_spread_between_scenarios_ignores_nulls_and_rounding_error(spark):
    values = {
        "even": [0.0, 1.0, 1.0, 6.0, None],
        "steady": [0.3, 0.1 + 0.2],
        "lone": [5.0],
        None: [None],
    }
    rows = [(region, value) for region in values for value in values[region]]
    report_df = spark.createDataFrame(rows, "region string, value double")
    label_columns = dict.fromkeys(
        ["metric_group", "boundaries", "metric", "time_period", "mode"],
        report_df.region,
    )
    assert_same_rows(
        collect_tuples(
            spread_between_scenarios(report_df.withColumns(label_columns)).drop(
                *label_columns
            )
        ),
        [
            ("even", 5, 4, 2.0, math.sqrt(22 / 3), 0.0, 1.0, 6.0),
            ("steady", 2, 2, 0.3, 0, 0.3, 0.3, 0.3),
            ("lone", 1, 1, 5.0, None, 5.0, 5.0, 5.0),
            (None, 1, 0, None, None, None, None, None),
        ],
    )
