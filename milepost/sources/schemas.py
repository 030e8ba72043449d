"""Schemas of the model outputs, and the files expected in a scenario folder."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from milepost.functions.geometry import GEOMETRY_TYPE
from milepost.settings import BOUNDARIES, DEFAULTS, HOURS, ReportSettings

PROFILE_MEASURES = ("volumes", "times", "passengers")
NETWORK_MODES = ("pv", "freight", "bus", "rail")
TRIP_ENDS = ("start", "end")


@dataclass(frozen=True)
class Layout:
    """Column names and types. Any ``optional`` columns missing from a file are read as null."""

    types: Mapping[str, str]
    optional: Sequence[str] = ()

    @property
    def required(self) -> list[str]:
        return [name for name in self.types if name not in self.optional]

    @property
    def numeric(self) -> list[str]:
        return [
            name for name, dtype in self.types.items() if dtype in ("double", "bigint")
        ]

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.types.items())

    def plus(self, **types: str) -> "Layout":
        return Layout({**self.types, **types}, self.optional)


def link_layout(boundaries: Sequence[str] = BOUNDARIES) -> Layout:
    types = {
        "id": "string",
        "from_node": "bigint",
        "to_node": "bigint",
        "length": "double",
        "capacity": "double",
        "lanes": "double",
        **dict.fromkeys(boundaries, "string"),
    }
    return Layout(types, optional=("from_node", "to_node"))


def profile_layout(hour_prefix: str = "") -> Layout:
    """Return the schema for a link's 24 hourly values, named 0 to 23 in files and h0 to h23 in tables."""
    return Layout(
        {"link_id": "string", **{f"{hour_prefix}{hour}": "double" for hour in HOURS}}
    )


def trip_layout(boundaries: Sequence[str] = BOUNDARIES) -> Layout:
    types = {
        "trip_id": "string",
        "person": "string",
        "dep_time": "string",
        "trav_time": "string",
        "traveled_distance": "double",
        "longest_distance_mode": "string",
        "end_activity_type": "string",
        **{
            f"{end}_{boundary}": "string"
            for boundary in boundaries
            for end in TRIP_ENDS
        },
    }
    return Layout(types)


def person_layout(boundaries: Sequence[str] = BOUNDARIES) -> Layout:
    types = {
        "person_id": "string",
        "household_id": "string",
        **_home_area_types(boundaries),
        "student_status": "string",
        "labour_force_status": "string",
    }
    return Layout(types, optional=("person_id", "household_id"))


def household_layout(boundaries: Sequence[str] = BOUNDARIES) -> Layout:
    types = {
        "household_id": "string",
        **_home_area_types(boundaries),
        "income_band": "string",
    }
    return Layout(types, optional=("income_band",))


def _home_area_types(boundaries: Sequence[str]) -> dict[str, str]:
    """Return the home area column types: codes for the two standard boundary levels, names for any others."""
    extra_types = {
        boundary: "string" for boundary in boundaries if boundary not in BOUNDARIES
    }
    return {"regional_council_simplified": "bigint", "sa2": "bigint", **extra_types}


PROFILE_TABLE = profile_layout("h").plus(scenario="string", mode="string")
ZONE_LOOKUP = Layout({"ord": "bigint", "sa22018_v1": "bigint", "sa22018__1": "string"})
ZONE_AREAS = ZONE_LOOKUP.plus(geometry=GEOMETRY_TYPE)
COUNCIL_AREAS = Layout(
    {"ord": "bigint", "regc2018_1": "string", "geometry": GEOMETRY_TYPE}
)
COUNCIL_CODES = Layout({"council_code": "bigint", "council_name": "string"})
DELIVERIES = Layout(
    {
        "file_id": "bigint",
        "scenario": "string",
        "file_name": "string",
        "received_at": "timestamp_ntz",
        "content": "string",
    }
)

LINK_FILE = "link_table.csv"
TRIP_FILE = "joined_trips.csv"
PERSON_FILE = "synthetic_persons.csv"
HOUSEHOLD_FILE = "synthetic_households.csv"
TABLE_FILES = (LINK_FILE, TRIP_FILE, PERSON_FILE, HOUSEHOLD_FILE)

# Captures the measure and mode from the file name of an hourly profile.
PROFILE_FILE_PATTERN = rf"^({'|'.join(PROFILE_MEASURES)})_(.+)\.csv$"


def profile_file_name(measure: str, mode: str) -> str:
    return f"{measure}_{mode}.csv"


def required_file_layouts(settings: ReportSettings = DEFAULTS) -> dict[str, Layout]:
    """Map each scenario file required by the full report to its schema (twelve files with the default modes)."""
    profile_files = [
        profile_file_name(measure, mode)
        for mode in settings.network_modes
        for measure in PROFILE_MEASURES
        if measure != "passengers" or mode in settings.transit_modes
    ]
    return {
        LINK_FILE: link_layout(settings.boundaries),
        **dict.fromkeys(profile_files, profile_layout()),
        TRIP_FILE: trip_layout(settings.boundaries),
        PERSON_FILE: person_layout(settings.boundaries),
        HOUSEHOLD_FILE: household_layout(settings.boundaries),
    }
