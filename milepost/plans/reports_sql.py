"""DuckDB SQL equivalents of the indicator reports."""

from milepost.plans import indicators_sql
from milepost.plans.common_sql import build_statement, union_all

_KEYS = "metric_group, boundaries, region, metric, time_period, mode"


def _pivot_scenarios(report_sql: str, *scenarios: str) -> str:
    value_exprs = ", ".join(
        f"max(value) FILTER (scenario = '{name}') AS {name.replace('-', '_')}"
        for name in scenarios
    )
    return f"""SELECT {_KEYS}, {value_exprs} FROM ({report_sql}) WHERE scenario IN {scenarios}
    GROUP BY ALL HAVING count(DISTINCT scenario) = {len(scenarios)}"""


def _fill_null_keys(report_sql: str) -> str:
    key_exprs = ", ".join(
        f"coalesce({key}, 'nan') AS {key}" for key in ("region", "time_period", "mode")
    )
    return f"SELECT * REPLACE ({key_exprs}) FROM ({report_sql})"


PRIVATE_VEHICLE_REPORT = union_all(
    indicators_sql.VEHICLE_TRAVEL,
    indicators_sql.ROAD_SUPPLY,
    indicators_sql.CONGESTION_SHARES,
)

PUBLIC_TRANSPORT_REPORT = indicators_sql.TRANSIT_TRAVEL

ASSIGNMENT_REPORT = union_all(PRIVATE_VEHICLE_REPORT, PUBLIC_TRANSPORT_REPORT)

TRIP_REPORT = indicators_sql.TRIP_INDICATORS

DEMOGRAPHICS_REPORT = indicators_sql.RESIDENT_COUNTS

HOUSEHOLD_INCOME_BANDS = build_statement("""
SELECT scenario, 'Demographics' AS metric_group, boundary AS boundaries, region,
       'Income (' || upper(income_band[1]) || income_band[2:] || ')' AS metric,
       NULL::VARCHAR AS time_period, NULL::VARCHAR AS mode, count(household_id)::DOUBLE AS value
FROM households WHERE region IS NOT NULL AND income_band IN ('high', 'medium', 'low')
GROUP BY scenario, boundary, region, income_band""")

ALL_INDICATORS = union_all(ASSIGNMENT_REPORT, TRIP_REPORT, DEMOGRAPHICS_REPORT)

SCENARIO_REPORT = _pivot_scenarios(ALL_INDICATORS, "base-ref", "future-ref")

TRIP_SCENARIO_REPORT = _pivot_scenarios(TRIP_REPORT, "base-ref", "future-ref")

SCENARIO_INDICATORS = f"""SELECT {_KEYS}, value AS "base-ref" FROM ({ALL_INDICATORS}) WHERE scenario = 'base-ref'"""

INDICATOR_CATALOGUE = f"""
SELECT metric_group, boundaries, metric, time_period, mode, count(*) AS report_rows, min(value) AS lowest,
       max(value) AS highest
FROM ({ALL_INDICATORS}) GROUP BY ALL"""

COMPARE_SCENARIOS = f"""SELECT {_KEYS}, base_ref AS "base-ref", future_ref AS "future-ref" FROM ({SCENARIO_REPORT})"""

CSV_REPORT = f"SELECT * REPLACE (nullif(region, '') AS region) FROM ({SCENARIO_REPORT})"

PARQUET_REPORT = _fill_null_keys(SCENARIO_REPORT)

ALL_SCENARIOS_PARQUET_REPORT = _fill_null_keys(
    _pivot_scenarios(ALL_INDICATORS, "base-ref", "future-ref", "toll-trial")
)

INDICATOR_SPREAD = f"""
SELECT metric_group, boundaries, region, metric, time_period, mode, count(*) AS runs, count(value) AS valued_runs,
       avg(value) AS mean_value, if(stddev(value) <= 1e-9 * max(abs(value)), 0, stddev(value)) AS std_dev,
       min(value) AS min_value, median(value) AS median_value, max(value) AS max_value
FROM ({ALL_INDICATORS}) GROUP BY ALL"""
