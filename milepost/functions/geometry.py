"""Planar geometry on arrays nested as polygons, rings (exterior first), vertices and [x, y] coordinates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from milepost.functions.sql import literal

GEOMETRY_TYPE = "array<array<array<array<double>>>>"

_WKT_VERTEX = literal(r"([^\s(),]+)\s+([^\s(),]+)[^(),]*")


def from_wkt(wkt: str) -> str:
    """Return SQL that parses a WKT POLYGON or MULTIPOLYGON, dropping Z values. Other geometry types fail the job."""
    rings = f"if({wkt} ILIKE '% EMPTY', '()', substring({wkt}, instr({wkt}, '(')))"
    json_array = (
        f"translate(regexp_replace({rings}, {_WKT_VERTEX}, '[$1,$2]'), '()', '[]')"
    )
    polygons = f"if({wkt} ILIKE 'POLYGON%(%', '[' || {json_array} || ']', {json_array})"
    return f"from_json({polygons}, '{GEOMETRY_TYPE}', map('mode', 'FAILFAST'))"


def all_vertices(geometry: str) -> Column:
    """Return the vertices of all rings in order, or an empty array for a null geometry."""
    return F.expr(f"coalesce(flatten(flatten({geometry})), array())")


def _moments(ring: str) -> str:
    """Return SQL for twice a ring's signed area and its first moments, using the shoelace formula.

    Coordinates are taken relative to the first vertex to avoid precision loss with large grid values. This also
    implicitly closes an open ring, because the edge back to that vertex contributes zero.
    """
    offsets = f"transform({ring}, vertex -> struct(vertex[0] - {ring}[0][0] AS x, vertex[1] - {ring}[0][1] AS y))"
    cross_product = "(so_far.x * next.y - next.x * so_far.y)"
    return f"""aggregate(
        {offsets},
        struct(0D AS x, 0D AS y, 0D AS twice_area, 0D AS x_moment, 0D AS y_moment),
        (so_far, next) -> struct(
            next.x AS x,
            next.y AS y,
            so_far.twice_area + {cross_product} AS twice_area,
            so_far.x_moment + (so_far.x + next.x) * {cross_product} AS x_moment,
            so_far.y_moment + (so_far.y + next.y) * {cross_product} AS y_moment
        )
    )"""


def area(geometry: str) -> Column:
    """Return the total area excluding holes, regardless of winding order, or 0 for a null or empty geometry."""
    signed_area_fn = f"(ring, position) -> if(position = 0, 0.5D, -0.5D) * abs({_moments('ring')}.twice_area)"
    ring_areas = f"flatten(transform({geometry}, polygon -> transform(polygon, {signed_area_fn})))"
    return F.expr(
        f"coalesce(aggregate({ring_areas}, 0D, (total, part) -> total + part), 0D)"
    )


def centroid(ring: str) -> Column:
    """Return the ring's centroid as a struct of ``x`` and ``y``. Both are null if the area is zero."""
    coordinates = ", ".join(
        f"get({ring}, 0)[{index}] + try_divide(moments.{axis}_moment, 3 * moments.twice_area) AS {axis}"
        for index, axis in enumerate("xy")
    )
    return F.expr(
        f"transform(array({_moments(ring)}), moments -> struct({coordinates}))[0]"
    )


def ring_edges(ring: str) -> Column:
    """Return the ring's edges from (``x1``, ``y1``) to (``x2``, ``y2``), including the closing edge."""
    next_vertex = f"{ring}[(position + 1) % size({ring})]"
    edge = f"struct(vertex[0] AS x1, vertex[1] AS y1, {next_vertex}[0] AS x2, {next_vertex}[1] AS y2)"
    return F.expr(f"transform({ring}, (vertex, position) -> {edge})")
