"""Convert Transverse Mercator grid coordinates to longitude and latitude, without a datum shift.

Uses Krüger's series to fourth order in the third flattening, as given by Karney (2011), "Transverse
Mercator with an accuracy of a few nanometers", Journal of Geodesy 85. The error is well under a millimetre
within 3,000 km of the central meridian.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from milepost.settings import NATIONAL_GRID, TransverseMercator

# Coefficients of n, n^2, n^3 and n^4 in the four terms of each series.
_SPHERE_TO_GRID = (
    (1 / 2, -2 / 3, 5 / 16, 41 / 180),
    (0, 13 / 48, -3 / 5, 557 / 1440),
    (0, 0, 61 / 240, -103 / 140),
    (0, 0, 0, 49561 / 161280),
)
_GRID_TO_SPHERE = (
    (1 / 2, -2 / 3, 37 / 96, -1 / 360),
    (0, 1 / 48, 1 / 15, -437 / 1440),
    (0, 0, 17 / 480, -37 / 840),
    (0, 0, 0, 4397 / 161280),
)
_CONFORMAL_TO_GEODETIC = (
    (2, -2 / 3, -2, 116 / 45),
    (0, 7 / 3, -8 / 5, -227 / 45),
    (0, 0, 56 / 15, -136 / 35),
    (0, 0, 0, 4279 / 630),
)


def inverse_projection_steps(grid: TransverseMercator = NATIONAL_GRID) -> list[str]:
    """Return SQL expressions that, applied in order, convert an [x, y] array ``point`` from the grid to degrees.

    The steps are separate because a single nested expression would evaluate each trigonometric term many times.
    """
    n = 1 / (2 * grid.inverse_flattening - 1)
    radius = grid.scale * grid.semi_major_axis / (1 + n) * (1 + n**2 / 4 + n**4 / 64)

    def build_series_sql(coefficients: tuple, term: Callable[[int], str]) -> str:
        return " + ".join(
            f"{factor!r}D * {term(k)}" for k, factor in _series_terms(coefficients, n)
        )

    east_correction = build_series_sql(
        _GRID_TO_SPHERE, lambda k: f"cos({k} * point[1]) * sinh({k} * point[0])"
    )
    north_correction = build_series_sql(
        _GRID_TO_SPHERE, lambda k: f"sin({k} * point[1]) * cosh({k} * point[0])"
    )
    latitude_correction = build_series_sql(
        _CONFORMAL_TO_GEODETIC, lambda k: f"sin({k} * point[1])"
    )
    equator_y = grid.false_northing - radius * _rectifying_latitude(
        grid.origin_latitude, n
    )
    return [
        f"array((point[0] - {grid.false_easting!r}D) / {radius!r}D, (point[1] - {equator_y!r}D) / {radius!r}D)",
        f"array(point[0] - ({east_correction}), point[1] - ({north_correction}))",
        "array(atan2(sinh(point[0]), cos(point[1])), asin(sin(point[1]) / cosh(point[0])))",
        f"array({grid.central_meridian!r}D + degrees(point[0]), degrees(point[1] + {latitude_correction}))",
    ]


def to_lon_lat(geometry: str, grid: TransverseMercator = NATIONAL_GRID) -> Column:
    """Convert every vertex to longitude and latitude, preserving the geometry's nesting and order."""
    ring_sql = "ring"
    for step in inverse_projection_steps(grid):
        ring_sql = f"transform({ring_sql}, point -> {step})"
    return F.expr(
        f"transform({geometry}, polygon -> transform(polygon, ring -> {ring_sql}))"
    )


def _series_terms(coefficients: tuple, n: float) -> list[tuple[int, float]]:
    """Return the angle multiplier and factor for each term of a series."""
    return [
        (
            2 * order,
            sum(coefficient * n**power for power, coefficient in enumerate(row, 1)),
        )
        for order, row in enumerate(coefficients, 1)
    ]


def _rectifying_latitude(latitude_deg: float, n: float) -> float:
    eccentricity = 2 * math.sqrt(n) / (1 + n)
    sin_lat = math.sin(math.radians(latitude_deg))
    conformal_lat = math.atan(
        math.sinh(
            math.atanh(sin_lat) - eccentricity * math.atanh(eccentricity * sin_lat)
        )
    )
    return conformal_lat + sum(
        factor * math.sin(k * conformal_lat)
        for k, factor in _series_terms(_SPHERE_TO_GRID, n)
    )
