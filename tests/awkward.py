"""Synthetic model outputs covering the edge cases that the table schemas allow."""

import csv
import io
import random
from datetime import datetime, timedelta

from milepost.sources.schemas import required_file_layouts, profile_layout
from tests.support import square, zone

NAN, INFINITY = float("nan"), float("inf")
SCENARIOS = ["base-ref"] * 4 + ["future-ref"] * 4 + ["toll-trial", "it's/odd = 1", ""]
COUNCILS = ["North", "North", "South", "south ", None]
ZONES = [
    "Centre",
    "Centre",
    "Centre",
    "Ōtaki",
    "Ōtaki",
    'Bay, "Upper"',
    " centre",
    "nan",
    "",
    "all",
    None,
]


def generate_edge_case_tables(seed=7):
    rng = random.Random(seed)
    return {
        "link_table": _with_duplicates(rng, [_random_link(rng) for _ in range(200)]),
        "link_volumes": _profiles(
            rng, 420, [0, 0, 10, 40, 80, 80, 100, 125.5, 400, -3]
        ),
        "link_times": _profiles(rng, 380, [0, 30, 30, 45.5, 72, 300, 9000, -1]),
        "link_passengers": _profiles(rng, 200, [0, 5, 60, 333, -2]),
        "joined_trips": _with_duplicates(rng, [_random_trip(rng) for _ in range(900)]),
        "synthetic_persons": _with_duplicates(
            rng, [_random_person(rng) for _ in range(260)]
        ),
        "synthetic_households": _with_duplicates(
            rng, [_random_household(rng) for _ in range(400)]
        ),
        "scenario_files": _random_deliveries(rng),
        "sa2_areas": [
            zone(1, "Replaced", [[square(0, 0)]]),
            zone(2, "Ōtaki", [[square(1000, 0)[:-1]]]),
            zone(
                3,
                'Bay, "Upper"',
                [[square(0, 1000)[::-1], square(200, 1200, 100)], [square(5000, 5000)]],
            ),
            zone(4, None, []),
            zone(5, "Centre", None),
            zone(6, "nan", [[square(0, 0)[:2]], []]),
            zone(7, "Only households", [[[]]]),
            zone(8, "Centre", [[square(0, 0)]], code=1),
            zone(9, "CENTRE", [[square(1000, 1000)]]),
        ],
        "council_areas": [
            {
                "ord": 1,
                "regc2018_1": "North",
                "geometry": [[square(0, 0, 1500), square(400, 400, 200)]],
            },
            {
                "ord": 2,
                "regc2018_1": "South",
                "geometry": [[square(-9000, 0)], [square(0, 0, 3000)[:-1]]],
            },
            {"ord": 3, "regc2018_1": None, "geometry": None},
        ],
        "council_codes": [
            {"council_code": code, "council_name": name}
            for code, name in {1: "North", 2: "South", 3: "North"}.items()
        ],
    }


def _with_duplicates(rng, rows):
    return rows + rng.choices(rows, k=len(rows) // 10)


def _skewed_id(rng, prefix, cardinality):
    """Return a random ID, skewed so that one hot key accounts for about a third of the rows."""
    return f"{prefix}{0 if rng.random() < 1 / 3 else rng.randrange(cardinality)}"


def _random_delivery_fields(rng):
    received_at = datetime(2024, 5, 9, 12) + timedelta(
        seconds=rng.choice([-86400, -0.25, 0, 0, 1.5, 3600])
    )
    return {"scenario": rng.choice(SCENARIOS), "received_at": received_at}


def _random_link(rng):
    nodes = [*range(-3, 30), *[5] * 15, 2**62 + 1, None]
    return {
        "id": _skewed_id(rng, "L", 40),
        "scenario": rng.choice(SCENARIOS),
        "from_node": rng.choice(nodes),
        "to_node": rng.choice(nodes),
        "length": rng.choice([100, 250.5, 250.5, 1000, 1000, 0, -0.0, -50, None, NAN]),
        "capacity": rng.choice([50, 100, 100, 100, 900, 0, -0.0, -100, None, NAN]),
        "lanes": rng.choice([1, 2, None, NAN]),
        "regional_council": rng.choice(COUNCILS),
        "sa2": rng.choice(ZONES),
    }


def _profiles(rng, num_rows, values):
    def random_profile():
        value_pool = rng.choice(
            [[*values, None, NAN]] * 4 + [[rng.choice(values)], [None, NAN]]
        )
        return {
            "link_id": _skewed_id(rng, "L", 45),
            "mode": rng.choice(
                ["pv", "pv", "pv", "freight", "bus", "bus", "rail", "PV"]
            ),
            **{f"h{hour}": rng.choice(value_pool) for hour in range(24)},
            **_random_delivery_fields(rng),
        }

    return _with_duplicates(rng, [random_profile() for _ in range(num_rows)])


def _random_trip(rng):
    def random_time(hours):
        if rng.random() < 0.04:
            return rng.choice(
                [
                    None,
                    "",
                    "07:15",
                    "7:0:0\n",
                    " 7:00:00",
                    "-1:00:00",
                    "٠٧:00:00",
                    "00007:00:00",
                ]
            )
        return f"{rng.choice(hours)}:{rng.choice(['00', '0', '15', '30', '59', '75'])}:{rng.choice(['00', '59'])}"

    person = rng.choice(
        [_skewed_id(rng, "p", 60)] * 12 + ["hgv_1", "van-hgv", "HGV_2", "", None]
    )
    return {
        "trip_id": rng.choice([f"t{rng.randrange(400)}"] * 9 + [None]),
        "person": person,
        "dep_time": random_time([0, 6, "07", 7, 8, 9, 14, 15, 17, 18, 23, 24, 9999]),
        "trav_time": random_time([0, 0, 0, "00", 1]),
        "traveled_distance": rng.choice(
            [
                *[rng.uniform(0, 45000)] * 20,
                0,
                -0.0,
                0.9,
                -1.5,
                1000,
                1000.9,
                39000,
                39001,
                None,
                NAN,
                INFINITY,
            ]
        ),
        "longest_distance_mode": rng.choice(
            ["car", "car", "bus", "ferry", "walk", "freight", "taxi", "Car", None]
        ),
        "end_activity_type": rng.choice(
            ["work", "work", "education", "home", "home", "other", "Work", None]
        ),
        "start_regional_council": rng.choice(COUNCILS),
        "end_regional_council": rng.choice(COUNCILS),
        "start_sa2": rng.choice(ZONES),
        "end_sa2": rng.choice([*ZONES, "Port"]),
        **_random_delivery_fields(rng),
    }


def _random_home_fields(rng, extra_zones):
    return {
        "scenario": rng.choice(SCENARIOS),
        "household_id": rng.choice([_skewed_id(rng, "g", 150)] * 9 + [None]),
        "regional_council_simplified": rng.choice([1, 1, 2, 3, 11, None]),
        "sa2": rng.choice([1, 1, 1, 1, 2, 4, 5, 6, 99, None, *extra_zones]),
    }


def _random_person(rng):
    return {
        "person_id": rng.choice([_skewed_id(rng, "p", 70)] * 9 + [None]),
        **_random_home_fields(rng, [3]),
        "student_status": rng.choice(
            ["full_time_school", "part_time_school", "part_time_tertiary", None]
        ),
        "labour_force_status": rng.choice(
            ["full_time", "part_time", "full_time ", "unemployed", None]
        ),
    }


def _random_household(rng):
    return {
        **_random_home_fields(rng, [7]),
        "income_band": rng.choice(
            ["high", "medium", "low", "High", "not_stated", None]
        ),
    }


def _random_deliveries(rng):
    layouts = {
        **required_file_layouts(),
        "passengers_freight.csv": profile_layout(),
        "volumes_tram.csv": profile_layout(),
    }
    files = [("complete", name) for name in layouts]
    files += [(f"run {rng.randrange(3)}", rng.choice(list(layouts))) for _ in range(60)]
    return [
        dict(
            _random_delivery_fields(rng),
            file_id=file_id,
            scenario=scenario,
            file_name=name,
            content=_random_corrupt_csv(rng, layouts[name]),
        )
        for file_id, (scenario, name) in enumerate(files)
    ]


def _random_corrupt_csv(rng, layout):
    """Generate deliberately malformed CSV content for the given layout."""
    if rng.random() < 0.1:
        return rng.choice(["", "\n\r\n", "\ufeff", " "])
    numbers = [
        "1",
        "2.0",
        "-2.9",
        "+.5",
        "7.",
        "1e3",
        "2E-2",
        "9007199254740993",
        "9223372036854775808",
    ]
    invalid_numbers = [
        "",
        "NA",
        "None",
        "nan",
        "12,5",
        "#ERR",
        " 3",
        "1d",
        "0x1F",
        "Infinity",
        "1_0",
        "١",
    ]
    strings = [
        "a",
        "a",
        "b",
        " a ",
        'say "hi", twice',
        '"',
        "back\\slash",
        "Ōtaki",
        "N/A",
        "null",
        "na",
        "",
    ]
    header = [*layout.types, "", "remark", rng.choice(list(layout.types))]
    rng.shuffle(header)
    header = header[rng.choice([0, 0, 0, 1, 3]) :]
    records = [header]
    for _ in range(rng.randrange(7)):
        fields = [
            rng.choice(
                strings
                if layout.types.get(name) == "string"
                else numbers * 3 + invalid_numbers
            )
            for name in header
        ]
        records.append(rng.choice([fields] * 5 + [fields[:2], [*fields, "extra"], []]))
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    line_ending = rng.choice(["\n", "\r\n"])
    csv.writer(buffer, quoting=quoting, lineterminator=line_ending).writerows(records)
    return rng.choice(["", "", "\ufeff", "\n"]) + buffer.getvalue().removesuffix(
        rng.choice(["", line_ending])
    )
