"""DuckDB SQL versions of the indicator jobs."""

from milepost.plans.common_sql import build_statement, union_all


def network_cells_cte(mode: str) -> str:
    """Build the ``cells`` CTE: a mode's joined link rows per region and period, with nulls where none match."""
    passenger_source = (
        "loads" if mode in ("bus", "rail") else "(FROM loads WHERE false)"
    )
    return f"""
    WITH pairs AS MATERIALIZED (
        SELECT * EXCLUDE (row_no), row_number() OVER () AS row_no
        FROM loaded LEFT JOIN times USING (scenario, mode, id) LEFT JOIN {passenger_source} USING (scenario, mode, id)
        WHERE mode = '{mode}'
    ), sums AS (
        SELECT row_no, link_no, period, capacity, count(*) AS hours, coalesce(sum(v[hour + 1]), 0) AS volume,
               coalesce(any_value(length), 0) AS metres,
               coalesce(sum(v[hour + 1] * length / 1000), 0) AS km,
               coalesce(sum(v[hour + 1] * t[hour + 1] / 3600), 0) AS time,
               sum(p[hour + 1] * length / 1000) AS passenger_km,
               sum(p[hour + 1] * t[hour + 1] / 3600) AS passenger_time
        FROM (SELECT *, unnest(range(24)) AS hour FROM pairs) JOIN period_hours USING (hour)
        GROUP BY ALL
    ), cells AS (
        SELECT r.scenario, r.boundary, r.region, r.period, s.* EXCLUDE (period)
        FROM (SELECT *, unnest(['AM', 'IP', 'PM', 'OP', 'Daily']) AS period FROM link_regions) r
        LEFT JOIN sums s ON s.link_no = r.link_no AND s.period = r.period AND r.region IS NOT NULL
    )"""


def _travel_sql(mode: str, metric_group: str, **metrics: str) -> str:
    sum_exprs = ", ".join(f"coalesce(sum({column}), 0)" for column in metrics)
    return build_statement(f"""{network_cells_cte(mode)}
    SELECT scenario, '{metric_group}' AS metric_group, boundary AS boundaries, region,
           unnest({list(metrics.values())}) AS metric, period AS time_period, '{mode}' AS mode,
           unnest([{sum_exprs}]) AS value
    FROM cells GROUP BY scenario, boundary, region, period""")


def _congestion_sql(mode: str, **metrics: str) -> str:
    share_exprs = ", ".join(
        f"if(count(row_no) = 0, 0, sum({column}) FILTER (congested) / nullif(sum({column}), 0))"
        for column in metrics
    )
    return build_statement(f"""{network_cells_cte(mode)}
    SELECT scenario, 'Assignment (Private Vehicle)' AS metric_group, boundary AS boundaries, region,
           unnest({list(metrics.values())}) || ' (> ' || percent || '.0% cap).' AS metric,
           period AS time_period, '{mode}' AS mode, unnest([{share_exprs}]) AS value
    FROM (SELECT *, if(capacity = 0, volume > 0, volume / (capacity * hours) > percent / 100) AS congested
          FROM (SELECT *, unnest([80, 100]) AS percent FROM cells))
    GROUP BY scenario, boundary, region, period, percent""")


def _transit_sql(mode: str) -> str:
    return _travel_sql(
        mode,
        f"Assignment ({mode})",
        km="Service Kilometers Travelled",
        time="Service Hours Travelled",
        passenger_km="Passengers Kilometers Travelled",
        passenger_time="Passengers Hours Travelled",
    )


def _filter_by_label(query: str, label: str) -> str:
    return f"FROM ({query}) WHERE contains(metric_group || metric, '{label}')"


VEHICLE_TRAVEL = _travel_sql(
    "pv",
    "Assignment (Private Vehicle)",
    km="Vehicle Kilometers Travelled",
    time="Vehicle Hours Travelled",
)

FREIGHT_TRAVEL = _travel_sql(
    "freight",
    "Assignment (Private Vehicle)",
    km="Freight Kilometers Travelled",
    time="Freight Hours Travelled",
)

CONGESTION_SHARES = _congestion_sql(
    "pv",
    metres="% of Road Km.",
    km="% of Vehicles Kilometers Travelled",
    time="% of Vehicles Hours Travelled",
)

FREIGHT_CONGESTION_SHARES = _congestion_sql(
    "freight",
    metres="% of Road Km.",
    km="% of congested Freight Kilometers Travelled",
    time="% of congested Freight Hours Travelled",
)

ROAD_SUPPLY = build_statement("""
SELECT r.scenario, 'Assignment (Private Vehicle)' AS metric_group, boundary AS boundaries, region,
       unnest(['Road Kilometers', 'Lane Kilometers']) AS metric, NULL::VARCHAR AS time_period,
       NULL::VARCHAR AS mode,
       unnest([coalesce(sum(l.length / 1000), 0), coalesce(sum(l.length * l.lanes / 1000), 0)]) AS value
FROM link_regions r LEFT JOIN loaded l ON l.link_no = r.link_no AND l.mode = 'pv' AND region IS NOT NULL
GROUP BY r.scenario, boundary, region""")

TRANSIT_TRAVEL = union_all(_transit_sql("bus"), _transit_sql("rail"))

TRIP_INDICATORS = build_statement("""
WITH by_end AS (
    SELECT *, unnest(['start', 'end']) AS trip_end FROM (SELECT DISTINCT scenario, boundary, region FROM trip_ends)
), by_mode AS (SELECT *, unnest(['pv', 'pt', 'active']) AS mode_group FROM by_end
), by_period AS (SELECT *, unnest(['AM', 'IP', 'PM', 'OP']) AS period FROM by_mode
), grid AS (SELECT *, unnest(['work', 'education']) AS end_activity_type FROM by_period)
SELECT scenario,
       unnest(['Average trips distance', 'Average trips time', 'Mode by trips counts for trip'])
           || ' (' || trip_end || ') in ' || boundary AS metric_group,
       boundary AS boundaries, region, end_activity_type AS metric, period AS time_period, mode_group AS mode,
       unnest([coalesce(avg(km), 0), coalesce(avg(duration / 3600), 0), count(trip_id)]) AS value
FROM grid LEFT JOIN trip_ends USING (scenario, boundary, region, trip_end, mode_group, period, end_activity_type)
GROUP BY scenario, boundary, region, trip_end, mode_group, period, end_activity_type""")

RESIDENT_COUNTS = build_statement("""
SELECT scenario, 'Demographics' AS metric_group, boundary AS boundaries, region, metric,
       NULL::VARCHAR AS time_period, NULL::VARCHAR AS mode,
       count(*) FILTER (counts AND region IS NOT NULL)::DOUBLE AS value
FROM (
    SELECT scenario, boundary, region,
           unnest(['Population', 'Households', 'School Enrolments', 'University Enrolments', 'Employments'])
               AS metric,
           unnest([true, false, student_status = 'full_time_school',
                   student_status IN ('full_time_tertiary', 'part_time_tertiary'),
                   labour_force_status IN ('full_time', 'part_time')]) AS counts
    FROM persons
    UNION ALL
    SELECT scenario, boundary, region, 'Households', household_id IS NOT NULL
    FROM households WHERE region IS NOT NULL
)
GROUP BY scenario, boundary, region, metric""")

VEHICLE_KM = _filter_by_label(VEHICLE_TRAVEL, "Kilometers")
VEHICLE_HOURS = _filter_by_label(VEHICLE_TRAVEL, "Hours")
FREIGHT_KM = _filter_by_label(FREIGHT_TRAVEL, "Kilometers")
FREIGHT_HOURS = _filter_by_label(FREIGHT_TRAVEL, "Hours")
CONGESTED_KM_SHARE = _filter_by_label(CONGESTION_SHARES, "Kilometers")
CONGESTED_HOURS_SHARE = _filter_by_label(CONGESTION_SHARES, "Hours")
CONGESTED_ROAD_SHARE = _filter_by_label(CONGESTION_SHARES, "Road")
FREIGHT_CONGESTED_KM_SHARE = _filter_by_label(FREIGHT_CONGESTION_SHARES, "Kilometers")
FREIGHT_CONGESTED_HOURS_SHARE = _filter_by_label(FREIGHT_CONGESTION_SHARES, "Hours")
ROAD_KM = _filter_by_label(ROAD_SUPPLY, "Road")
LANE_KM = _filter_by_label(ROAD_SUPPLY, "Lane")
SERVICE_KM = _filter_by_label(TRANSIT_TRAVEL, "Service Kilometers")
SERVICE_HOURS = _filter_by_label(TRANSIT_TRAVEL, "Service Hours")
PASSENGER_KM = _filter_by_label(TRANSIT_TRAVEL, "Passengers Kilometers")
PASSENGER_HOURS = _filter_by_label(TRANSIT_TRAVEL, "Passengers Hours")
TRIP_MEAN_DISTANCE = _filter_by_label(TRIP_INDICATORS, "trips distance")
TRIP_MEAN_TIME = _filter_by_label(TRIP_INDICATORS, "trips time")
TRIP_MODE_COUNTS = _filter_by_label(TRIP_INDICATORS, "trips counts")
POPULATION = _filter_by_label(RESIDENT_COUNTS, "Population")
HOUSEHOLDS = _filter_by_label(RESIDENT_COUNTS, "Households")
SCHOOL_ENROLMENTS = _filter_by_label(RESIDENT_COUNTS, "School")
UNIVERSITY_ENROLMENTS = _filter_by_label(RESIDENT_COUNTS, "University")
EMPLOYMENT = _filter_by_label(RESIDENT_COUNTS, "Employments")
