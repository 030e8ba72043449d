"""Report configuration: periods, modes, geographic levels, thresholds and the map projection."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

Periods = Mapping[str, Sequence[int]]

HOURS = tuple(range(24))

# Hours of the morning peak, inter-peak, evening peak and off-peak. Hour 18 is evening peak for
# links but off-peak for trip departures, and trips have no daily period.
LINK_PERIODS = {
    "AM": (7, 8),
    "IP": (9, 10, 11, 12, 13, 14),
    "PM": (15, 16, 17, 18),
    "OP": (0, 1, 2, 3, 4, 5, 6, 19, 20, 21, 22, 23),
    "Daily": HOURS,
}
TRIP_PERIODS = {
    "AM": (7, 8),
    "IP": (9, 10, 11, 12, 13, 14),
    "PM": (15, 16, 17),
    "OP": (0, 1, 2, 3, 4, 5, 6, 18, 19, 20, 21, 22, 23),
}

# Maps each reported mode group to its modes in the trip log.
MODE_GROUPS = {
    "pv": ("car", "car_passenger"),
    "pt": ("bus", "rail", "ferry", "lightrail", "train"),
    "active": ("walk", "bike"),
    "freight": ("freight",),
}

# Statuses of the synthetic population that count as enrolled or employed.
SCHOOL_STATUSES = ("full_time_school",)
UNIVERSITY_STATUSES = ("full_time_tertiary", "part_time_tertiary")
EMPLOYED_STATUSES = ("full_time", "part_time")

# New Zealand regional councils by code, used as a fallback when the input has no council_codes table.
COUNCIL_NAMES = {
    1: "Northland Region",
    2: "Auckland Region",
    3: "Waikato Region",
    4: "Bay of Plenty Region",
    5: "Gisborne Region",
    6: "Hawke's Bay Region",
    7: "Taranaki Region",
    8: "Manawatu-Whanganui Region",
    9: "Wellington Region",
    10: "Marlborough Region",
    12: "West Coast Region",
    13: "Canterbury Region",
    14: "Otago Region",
    15: "Southland Region",
}

# The two geographic levels, coarse to fine, and the scenarios that are compared by default.
BOUNDARIES = ("regional_council", "sa2")
BASE, FUTURE = "base-ref", "future-ref"
ALL_SCENARIOS = (BASE, FUTURE, "toll-trial")

# Upper bound of the last one-kilometre trip distance band.
LONGEST_BAND_KM = 39


@dataclass(frozen=True)
class ReportSettings:
    """Settings shared by all indicator families.

    ``private_modes`` get travel and congestion indicators, and the first also gets road supply indicators.
    ``transit_modes`` get service and passenger indicators. A trip whose person id contains
    ``freight_marker`` is classified as freight regardless of its mode. With ``strict``, a malformed number, an
    invalid trip or a null area code fails the job instead of being ignored. ``quoted_line_breaks`` allows multiline
    records in scenario folders; when disabled, such a record fails the job, which guards against stray quotes.
    """

    boundaries: Sequence[str] = BOUNDARIES
    link_periods: Periods = field(default_factory=LINK_PERIODS.copy)
    private_modes: Sequence[str] = ("pv",)
    transit_modes: Sequence[str] = ("bus", "rail")
    congestion_thresholds: Sequence[float] = (0.8, 1.0)
    trip_periods: Periods = field(default_factory=TRIP_PERIODS.copy)
    mode_groups: Mapping[str, Sequence[str]] = field(default_factory=MODE_GROUPS.copy)
    trip_modes: Sequence[str] = ("pv", "pt", "active")
    trip_purposes: Sequence[str] = ("work", "education")
    freight_marker: str = "hgv"
    strict: bool = False
    quoted_line_breaks: bool = True

    def __post_init__(self) -> None:
        for period, hours in self.link_periods.items():
            if not set(hours) <= set(HOURS):
                raise ValueError(f"Link period {period!r} has hours outside 0 to 23")
        uniqueness_checks = {
            "boundaries": self.boundaries,
            "private_modes and transit_modes": self.network_modes,
            "congestion_thresholds": self.congestion_thresholds,
            "trip_periods": [
                hour for hours in self.trip_periods.values() for hour in hours
            ],
            "mode_groups": [
                mode for modes in self.mode_groups.values() for mode in modes
            ],
            "trip_modes": self.trip_modes,
            "trip_purposes": self.trip_purposes,
        }
        for name, values in uniqueness_checks.items():
            if len(set(values)) < len(values):
                raise ValueError(f"A value comes twice in {name}")

    @property
    def network_modes(self) -> tuple[str, ...]:
        return (*self.private_modes, *self.transit_modes)


@dataclass(frozen=True)
class TransverseMercator:
    """Projection parameters, with angles in degrees and lengths in metres. The default is NZTM2000 on GRS80."""

    central_meridian: float = 173.0
    origin_latitude: float = 0.0
    scale: float = 0.9996
    false_easting: float = 1_600_000.0
    false_northing: float = 10_000_000.0
    semi_major_axis: float = 6_378_137.0
    inverse_flattening: float = 298.257222101


DEFAULTS = ReportSettings()
NATIONAL_GRID = TransverseMercator()
