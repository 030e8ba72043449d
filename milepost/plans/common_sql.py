"""Definitions that the DuckDB statements of the jobs share, for the default settings.

The statements take the plain way where the jobs take the fast one: they join every repeated row and work on
one row per link and hour. That makes them an independent check.
"""

_HOURLY_CELLS = ", ".join(f"nullif(h{hour}, 'NaN')" for hour in range(24))
_TIME_PATTERN = "[0-9]{1,4}(:[0-9]{1,4}){2}"
_TIME_TO_SECONDS = "list_reduce(try_cast(string_split({}, ':') AS BIGINT[]), lambda total, part: total * 60 + part)"

_SHARED_CTES = f"""
hours AS (
    SELECT hour::INT AS hour,
           CASE WHEN hour IN (7, 8) THEN 'AM' WHEN hour BETWEEN 9 AND 14 THEN 'IP'
                WHEN hour BETWEEN 15 AND 18 THEN 'PM' ELSE 'OP' END AS period
    FROM range(24) t(hour)
),
period_hours AS (FROM hours UNION ALL SELECT hour, 'Daily' FROM hours),
links AS MATERIALIZED (
    SELECT * REPLACE (nullif(length, 'NaN') AS length, nullif(capacity, 'NaN') AS capacity,
                      nullif(lanes, 'NaN') AS lanes),
           row_number() OVER () AS link_no
    FROM link_table
),
link_regions AS (
    SELECT *, unnest(['regional_council', 'sa2']) AS boundary, unnest([regional_council, sa2]) AS region FROM links
),
volumes AS (SELECT scenario, mode, link_id AS id, [{_HOURLY_CELLS}] AS v FROM link_volumes),
times AS (SELECT scenario, mode, link_id AS id, [{_HOURLY_CELLS}] AS t FROM link_times),
loads AS (SELECT scenario, mode, link_id AS id, [{_HOURLY_CELLS}] AS p FROM link_passengers),
loaded AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM links JOIN volumes USING (scenario, id)),
loaded_hours AS (SELECT * EXCLUDE (v), unnest(range(24)) AS hour, unnest(v) AS volume FROM loaded),
loaded_periods AS (
    SELECT row_no, link_no, scenario, mode, id, regional_council, sa2, period, coalesce(sum(volume), 0) AS total,
           CASE WHEN capacity <> 0 THEN total / (capacity * count(*))
                WHEN capacity = 0 AND total > 0 THEN 'Infinity'::DOUBLE END AS mean_vc
    FROM loaded_hours JOIN period_hours USING (hour)
    GROUP BY row_no, link_no, scenario, mode, id, regional_council, sa2, period, capacity
),
joined AS MATERIALIZED (
    SELECT * EXCLUDE (row_no), row_number() OVER () AS row_no
    FROM loaded LEFT JOIN times USING (scenario, mode, id) LEFT JOIN loads USING (scenario, mode, id)
),
joined_hours AS (
    SELECT * EXCLUDE (v, t, p), unnest(range(24)) AS hour, unnest(v) AS volume, unnest(t) AS seconds,
           unnest(p) AS passengers
    FROM joined
),
car_km AS (
    SELECT r.scenario, boundary, region, coalesce(sum(list_sum(v) * r.length / 1000), 0) AS vehicle_km,
           count(row_no) AS joined_rows
    FROM link_regions r LEFT JOIN loaded l ON l.link_no = r.link_no AND mode = 'pv'
    GROUP BY ALL
),
checked_trips AS (
    SELECT *,
           CASE WHEN person IS NULL THEN 'missing_person'
                WHEN dep_time IS NULL THEN 'missing_dep_time'
                WHEN NOT regexp_full_match(dep_time, '{_TIME_PATTERN}') THEN 'bad_dep_time'
                WHEN trav_time IS NULL THEN 'missing_trav_time'
                WHEN NOT regexp_full_match(trav_time, '{_TIME_PATTERN}') THEN 'bad_trav_time'
                WHEN isfinite(traveled_distance) IS NOT TRUE THEN 'bad_distance' END AS reason
    FROM joined_trips
),
trips AS (
    SELECT *, {_TIME_TO_SECONDS.format("dep_time")} AS dep, {_TIME_TO_SECONDS.format("trav_time")} AS duration,
           trunc(traveled_distance) / 1000 AS km,
           CASE WHEN contains(person, 'hgv') OR longest_distance_mode = 'freight' THEN 'freight'
                WHEN longest_distance_mode IN ('car', 'car_passenger') THEN 'pv'
                WHEN longest_distance_mode IN ('bus', 'rail', 'ferry', 'lightrail', 'train') THEN 'pt'
                WHEN longest_distance_mode IN ('walk', 'bike') THEN 'active' END AS mode_group,
           CASE WHEN dep < 7 * 3600 THEN 'OP' WHEN dep < 9 * 3600 THEN 'AM' WHEN dep < 15 * 3600 THEN 'IP'
                WHEN dep < 18 * 3600 THEN 'PM' WHEN dep < 24 * 3600 THEN 'OP' END AS period
    FROM checked_trips WHERE reason IS NULL
),
trip_ends AS (
    SELECT *, unnest(['start', 'end', 'start', 'end']) AS trip_end,
           unnest(['regional_council', 'regional_council', 'sa2', 'sa2']) AS boundary,
           unnest([start_regional_council, end_regional_council, start_sa2, end_sa2]) AS region
    FROM trips
),
zones AS (SELECT DISTINCT ON (sa22018_v1) * FROM sa2_areas ORDER BY ord DESC),
area_names AS (
    SELECT 'regional_council' AS boundary, council_code AS code, council_name AS region, true AS listed
    FROM council_codes
    UNION ALL SELECT 'sa2', sa22018_v1, sa22018__1, true FROM zones
),
residents AS (
    SELECT *, unnest(['regional_council', 'sa2']) AS boundary, unnest([regional_council_simplified, sa2]) AS code
    FROM (SELECT *, 'persons' AS source FROM synthetic_persons
          UNION ALL BY NAME SELECT *, 'households' AS source FROM synthetic_households)
),
persons AS (FROM residents LEFT JOIN area_names USING (boundary, code) WHERE source = 'persons'),
households AS (FROM residents LEFT JOIN area_names USING (boundary, code) WHERE source = 'households'),
layers AS (
    SELECT 'regional_council' AS layer, ord, regc2018_1 AS region, geometry FROM council_areas
    UNION ALL SELECT 'sa2', ord, sa22018__1, geometry FROM sa2_areas
)"""


def build_statement(query: str) -> str:
    """A complete statement from a query that may use the shared definitions."""
    return f"WITH {_SHARED_CTES}\nSELECT * FROM ({query})"


def union_all(*statements: str) -> str:
    return "\nUNION ALL\n".join(f"({each})" for each in statements)
