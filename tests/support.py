"""Test helpers for building small model output tables and comparing results."""

import io
import math
from contextlib import redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from milepost.operators.skew import BROADCAST_BYTES_CONF, ROWS_PER_TASK_CONF
from milepost.plans.common_sql import build_statement

NOON = datetime(2024, 5, 6, 12)

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}

# Low thresholds force small tables through the large-table code paths: salting, many blocks, no broadcast joins.
SMALL_TASK_CONF = {
    ROWS_PER_TASK_CONF: "12",
    BROADCAST_BYTES_CONF: "0",
    **NO_BROADCAST_CONF,
}

_TEXT = pa.string()
_WHOLE = pa.int64()
_NUMBER = pa.float64()
_TIME = pa.timestamp("us")
_GEOMETRY = pa.list_(pa.list_(pa.list_(pa.list_(_NUMBER))))
_PROFILE_FIELDS = {
    "link_id": _TEXT,
    "scenario": _TEXT,
    "mode": _TEXT,
    **{f"h{hour}": _NUMBER for hour in range(24)},
    "received_at": _TIME,
}
_HOME_FIELDS = {
    "scenario": _TEXT,
    "household_id": _TEXT,
    "regional_council_simplified": _WHOLE,
    "sa2": _WHOLE,
}
TABLE_SCHEMAS = {
    "link_table": {
        **dict.fromkeys(("id", "scenario"), _TEXT),
        **dict.fromkeys(("from_node", "to_node"), _WHOLE),
        **dict.fromkeys(("length", "capacity", "lanes"), _NUMBER),
        **dict.fromkeys(("regional_council", "sa2"), _TEXT),
    },
    "link_volumes": _PROFILE_FIELDS,
    "link_times": _PROFILE_FIELDS,
    "link_passengers": _PROFILE_FIELDS,
    "joined_trips": {
        **dict.fromkeys(
            ("trip_id", "scenario", "person", "dep_time", "trav_time"), _TEXT
        ),
        "traveled_distance": _NUMBER,
        **dict.fromkeys(("longest_distance_mode", "end_activity_type"), _TEXT),
        **dict.fromkeys(
            ("start_regional_council", "end_regional_council", "start_sa2", "end_sa2"),
            _TEXT,
        ),
        "received_at": _TIME,
    },
    "synthetic_persons": {
        "person_id": _TEXT,
        **_HOME_FIELDS,
        "student_status": _TEXT,
        "labour_force_status": _TEXT,
    },
    "synthetic_households": {**_HOME_FIELDS, "income_band": _TEXT},
    "scenario_files": {
        "file_id": _WHOLE,
        "scenario": _TEXT,
        "file_name": _TEXT,
        "received_at": _TIME,
        "content": _TEXT,
    },
    "sa2_areas": {
        "ord": _WHOLE,
        "sa22018_v1": _WHOLE,
        "sa22018__1": _TEXT,
        "geometry": _GEOMETRY,
    },
    "council_areas": {"ord": _WHOLE, "regc2018_1": _TEXT, "geometry": _GEOMETRY},
    "council_codes": {"council_code": _WHOLE, "council_name": _TEXT},
}


def write_tables(folder, parts=1, **rows_by_table):
    """Write each table as ``parts`` Parquet files, empty if no rows are given. Rows default to the base scenario."""
    for name, columns in TABLE_SCHEMAS.items():
        path = Path(folder) / f"{name}.parquet"
        path.mkdir(parents=True, exist_ok=True)
        rows = [
            {"scenario": "base-ref", "received_at": NOON, **row}
            for row in rows_by_table.get(name, [])
        ]
        part_offset = len(list(path.iterdir()))
        for part in range(parts):
            table = pa.Table.from_pylist(rows[part::parts], pa.schema(columns))
            pq.write_table(table, path / f"part-{part_offset + part}.parquet")
    return str(folder)


def read_rows(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def link(link_id, sa2="A", length=1000, capacity=100, lanes=1, **more):
    attributes = {"length": length, "capacity": capacity, "lanes": lanes}
    return {
        "id": link_id,
        "regional_council": "North",
        "sa2": sa2,
        **attributes,
        **more,
    }


def profile(link_id, mode="pv", every_hour=0, **more):
    return {
        "link_id": link_id,
        "mode": mode,
        **{f"h{hour}": every_hour for hour in range(24)},
        **more,
    }


def trip(
    dep="08:00:00",
    duration="00:10:00",
    metres=1000,
    mode="car",
    purpose="work",
    start="A",
    end="B",
    **more,
):
    return {
        "trip_id": "t",
        "person": "p",
        "dep_time": dep,
        "trav_time": duration,
        "traveled_distance": metres,
        "longest_distance_mode": mode,
        "end_activity_type": purpose,
        "start_regional_council": "North",
        "end_regional_council": "North",
        "start_sa2": start,
        "end_sa2": end,
        **more,
    }


def zone(position, name, geometry=None, code=None):
    return {
        "ord": position,
        "sa22018_v1": position if code is None else code,
        "sa22018__1": name,
        "geometry": geometry,
    }


def square(east, north, side=1000):
    """Return a square as a closed ring, offset from a point in the middle of the national grid."""
    corners = [(0, 0), (side, 0), (side, side), (0, side), (0, 0)]
    return [[1_700_000.0 + east + x, 5_500_000.0 + north + y] for x, y in corners]


def run_sql(root, sql, tables=TABLE_SCHEMAS):
    with duckdb.connect() as connection:
        for name in tables:
            connection.from_arrow(pq.read_table(f"{root}/{name}.parquet")).create(name)
        return pa.table(connection.sql(sql))


def query(root, sql):
    """Run a DuckDB query that may reference the shared SQL definitions and return its rows as tuples."""
    return collect_tuples(run_sql(root, build_statement(sql)))


def get_physical_plan(df):
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_file_mtimes(folder):
    """Map every file under ``folder`` to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def collect_tuples(table):
    """Collect the rows of an Arrow table or a Spark DataFrame as tuples."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, allowing for floating-point rounding in sums."""

    def sort_key(row):
        rounded = [
            float(f"{value:.7g}") if isinstance(value, float) else value
            for value in row
        ]
        return [(value is not None, value) for value in rounded]

    def values_match(left, right):
        if isinstance(left, float) and right is not None:
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    assert len(actual) == len(expected)
    pairs = zip(sorted(actual, key=sort_key), sorted(expected, key=sort_key))
    mismatches = [
        (left, right)
        for left, right in pairs
        if not all(map(values_match, left, right))
    ]
    # Rounding can sort nearly equal rows differently, so check each mismatch against all unmatched expected rows.
    candidates = [right for _, right in mismatches]
    for left, right in mismatches:
        matched_row = next(
            (row for row in candidates if all(map(values_match, left, row))), None
        )
        assert (
            matched_row is not None
        ), f"{left} is not expected; the row in its place is {right}"
        candidates.remove(matched_row)


def assert_matches_sql(result_df, root, sql, tables=TABLE_SCHEMAS):
    actual = result_df.toArrow()
    expected = run_sql(root, sql, tables)
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(
        _unmatched_rows(actual, expected), _unmatched_rows(expected, actual)
    )


def _unmatched_rows(left, right):
    """Return the rows of ``left`` with no exact match in ``right``. Only these need a row-by-row comparison."""
    with duckdb.connect() as connection:
        connection.register("these", left).register("those", right)
        return connection.sql("FROM these EXCEPT ALL FROM those").fetchall()
