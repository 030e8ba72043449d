"""Small test cases with hand-calculated results, to catch logic errors shared by a job and its reference SQL."""

import pytest
from pytest import approx

from milepost import ReportSettings
from milepost.operators import comparison
from milepost.operators.report import REPORT_KEY
from milepost.plans import reports, tracing
from tests.support import link, profile, collect_tuples, trip, write_tables, zone

LINKS = [
    link("1", "A", length=1000, capacity=100, lanes=2),
    link("2", "A", length=3000, capacity=200),
    link("3", "B", length=2000),
    link("4", "C", length=500),
    link("5", "D", capacity=0),
    link("6", None, length=4000),
]
VOLUMES = [
    profile("1", h7=100, h8=100, h18=50),
    profile("2", h7=300, h8=None),
    profile("3", h7=10, h8=10),
    profile("5", h7=4),
    profile("6", h7=10, h8=10),
    profile("1", "bus", h7=6),
    profile("2", "bus", h7=2),
    profile("4", "freight", h7=300),
]
TIMES = [
    *(
        profile(link_id, every_hour=seconds)
        for link_id, seconds in {"1": 72, "2": 120, "3": 180, "6": 60}.items()
    ),
    profile("1", "bus", h7=120),
    profile("2", "bus", h7=360),
]
TRIPS = [
    trip("07:00:00", "00:30:00", 10000.9, "car", "work", "A", "B", trip_id="t1"),
    trip(
        "08:59:59", "01:00:00", 20000, "car_passenger", "work", "A", "A", trip_id="t2"
    ),
    trip(
        "07:30:00",
        "00:10:00",
        39001,
        "car",
        "work",
        "A",
        "C",
        trip_id="t3",
        person="hgv_1",
    ),
    trip("18:00:00", "00:15:00", 3000, "train", "education", "B", "A", trip_id="t4"),
    trip("25:10:00", "00:20:00", 1000, "walk", "work", "B", "B", trip_id="t5"),
    trip("09:00:00", "00:20:00", 0, "taxi", "work", "B", "B", trip_id="t6"),
]
PERSONS = [
    {
        "regional_council_simplified": council,
        "sa2": code,
        "student_status": student_status,
        "labour_force_status": labour_status,
    }
    for council, code, student_status, labour_status in [
        (2, 1, "full_time_school", None),
        (2, 1, "part_time_tertiary", "part_time"),
        (2, 2, None, "full_time"),
        (11, 99, "full_time_tertiary", "full_time"),
    ]
]
HOUSEHOLDS = [
    {"household_id": household_id, "regional_council_simplified": council, "sa2": code}
    for household_id, council, code in [("h1", 2, 1), (None, 2, 1), ("h3", 9, 3)]
]


@pytest.fixture(scope="module")
def town(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("town"),
        link_table=LINKS,
        link_volumes=VOLUMES,
        link_times=TIMES,
        link_passengers=[profile("1", "bus", h7=90)],
        joined_trips=TRIPS,
        synthetic_persons=PERSONS,
        synthetic_households=HOUSEHOLDS,
        sa2_areas=[zone(1, "A"), zone(2, "B"), zone(3, "C")],
        council_codes=[
            {"council_code": 2, "council_name": "North"},
            {"council_code": 9, "council_name": "South"},
        ],
    )


@pytest.fixture(scope="module")
def report(spark, town):
    return reports.all_indicators(spark, town).collect()


def get_metric_values_by_region(rows, metric, period=None, mode=None, boundary="sa2"):
    key = (metric, period, mode, boundary)
    return {
        row.region: row.value
        for row in rows
        if (row.metric, row.time_period, row.mode, row.boundaries) == key
    }


@pytest.mark.parametrize(
    ("metric", "period", "mode", "expected"),
    [
        ("Vehicle Kilometers Travelled", "AM", "pv", [1100, 40, 0, 4, 0]),
        ("Vehicle Kilometers Travelled", "PM", "pv", [50, 0, 0, 0, 0]),
        ("Vehicle Hours Travelled", "AM", "pv", [14, 1, 0, 0, 0]),
        ("Road Kilometers", None, None, [4, 2, 0, 1, 0]),
        ("Lane Kilometers", None, None, [5, 2, 0, 1, 0]),
        (
            "% of Vehicles Kilometers Travelled (> 80.0% cap).",
            "AM",
            "pv",
            [200 / 1100, None, 0, 1, 0],
        ),
        (
            "% of Vehicles Hours Travelled (> 80.0% cap).",
            "AM",
            "pv",
            [4 / 14, None, 0, None, 0],
        ),
        ("% of Road Km. (> 80.0% cap).", "AM", "pv", [0.25, None, 0, 1, 0]),
        (
            "% of Vehicles Kilometers Travelled (> 100.0% cap).",
            "AM",
            "pv",
            [None, None, 0, 1, 0],
        ),
        ("Service Kilometers Travelled", "AM", "bus", [12, 0, 0, 0, 0]),
        ("Service Hours Travelled", "AM", "bus", [0.4, 0, 0, 0, 0]),
        ("Passengers Kilometers Travelled", "AM", "bus", [90, 0, 0, 0, 0]),
        ("Passengers Hours Travelled", "AM", "bus", [3, 0, 0, 0, 0]),
        ("Passengers Hours Travelled", "Daily", "rail", [0, 0, 0, 0, 0]),
    ],
)
def test_network_indicators(report, metric, period, mode, expected):
    assert get_metric_values_by_region(report, metric, period, mode) == approx(
        dict(zip(["A", "B", "C", "D", None], expected))
    )


def test_trip_indicators_are_zero_except_for_reported_trips(report):
    rows = [row for row in report if row.metric_group.endswith(") in sa2")]
    nonzero_values = {
        ("pv", "AM", "work", "start", "A"): (15, 0.75, 2),
        ("pv", "AM", "work", "end", "A"): (20, 1, 1),
        ("pv", "AM", "work", "end", "B"): (10, 0.5, 1),
        ("pt", "OP", "education", "start", "B"): (3, 0.25, 1),
        ("pt", "OP", "education", "end", "A"): (3, 0.25, 1),
    }
    metric_groups = (
        "Average trips distance",
        "Average trips time",
        "Mode by trips counts for trip",
    )
    expected = {
        (f"{group} ({trip_end}) in sa2", "sa2", region, purpose, period, mode): value
        for (mode, period, purpose, trip_end, region), values in nonzero_values.items()
        for group, value in zip(metric_groups, values)
    }
    assert len(rows) == 3 * 144
    assert {row[1:-1]: row.value for row in rows if row.value != 0} == approx(expected)


@pytest.mark.parametrize(
    ("metric", "boundary", "expected"),
    [
        ("Population", "sa2", {"A": 2, "B": 1, None: 0}),
        ("Households", "sa2", {"A": 1, "B": 0, "C": 1, None: 0}),
        ("School Enrolments", "sa2", {"A": 1, "B": 0, None: 0}),
        ("University Enrolments", "sa2", {"A": 1, "B": 0, None: 0}),
        ("Employments", "sa2", {"A": 1, "B": 1, None: 0}),
        ("Population", "regional_council", {"North": 3, None: 0}),
        ("Households", "regional_council", {"North": 1, "South": 1, None: 0}),
    ],
)
def test_demographics(report, metric, boundary, expected):
    assert get_metric_values_by_region(report, metric, boundary=boundary) == expected


def test_distance_bands_include_upper_bound(spark, town):
    bands_df = (
        tracing.trips_in_distance_bands(spark, town)
        .orderBy("trip_id")
        .select("lower_km", "upper_km")
    )
    assert collect_tuples(bands_df) == [
        (9, 10),
        (19, 20),
        (None, None),
        (2, 3),
        (0, 1),
        (None, None),
    ]


def test_modes_periods_boundaries_and_thresholds_are_configurable(spark, town):
    settings = ReportSettings(
        boundaries=["sa2"],
        link_periods={"Rush": [7]},
        private_modes=["freight", "pv"],
        congestion_thresholds=[1.1],
    )
    rows = reports.private_vehicle_report(spark, town, settings=settings).collect()
    assert len({row[:-1] for row in rows}) == len(rows) == 5 * (2 * 5 + 2)
    assert get_metric_values_by_region(rows, "Road Kilometers") == {
        "A": 0,
        "B": 0,
        "C": 0.5,
        "D": 0,
        None: 0,
    }
    assert (
        get_metric_values_by_region(
            rows, "Freight Kilometers Travelled", "Rush", "freight"
        )["C"]
        == 150
    )
    assert (
        get_metric_values_by_region(
            rows, "% of Road Km. (> 110.0% cap).", "Rush", "pv"
        )["A"]
        == 0.75
    )


def test_trip_periods_and_mode_groups_are_configurable(spark, town):
    settings = ReportSettings(
        trip_periods={"Day": range(24), "Late": range(24, 30)},
        mode_groups={"hired": ["taxi"], "slow": ["walk"]},
        trip_modes=["hired", "slow"],
    )
    report_df = reports.trip_report(spark, town, scenario="base-ref", settings=settings)
    counts_df = report_df.filter(
        "metric_group = 'Mode by trips counts for trip (end) in sa2' AND `base-ref` > 0"
    )
    assert report_df.columns == [*REPORT_KEY, "base-ref"]
    assert sorted(collect_tuples(counts_df.select("mode", "time_period"))) == [
        ("hired", "Day"),
        ("slow", "Late"),
    ]


@pytest.mark.parametrize(
    "wrong",
    [
        {"link_periods": {"Night": [24]}},
        {"private_modes": ["bus"]},
        {"trip_periods": {"a": [1], "b": [1]}},
    ],
)
def test_invalid_settings_are_rejected(wrong):
    with pytest.raises(ValueError):
        ReportSettings(**wrong)


def test_pivot_keeps_null_keys_and_values_but_drops_keys_missing_from_a_scenario(spark):
    values_by_metric = {
        "both": (2.0, 3.0),
        "one null": (None, 0.4),
        "all null": (None, None),
        "only base": (5.0,),
    }
    rows = [
        (scenario, "group", "sa2", None, metric, None, None, value)
        for metric, values in values_by_metric.items()
        for scenario, value in zip(["base", "future 2.0"], values)
    ]
    schema = (
        ", ".join(f"{key} string" for key in ["scenario", *REPORT_KEY])
        + ", value double"
    )
    pivoted_df = comparison.pivot_scenarios(
        spark.createDataFrame(rows, schema), ["future 2.0", "base"]
    )
    assert pivoted_df.columns[-2:] == ["future 2.0", "base"]
    assert {row.metric: row[-2:] for row in pivoted_df.collect()} == {
        "both": (3.0, 2.0),
        "one null": (0.4, None),
        "all null": (None, None),
    }
