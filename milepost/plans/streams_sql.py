"""DuckDB SQL equivalents of the streaming jobs' results after all input is processed."""

from milepost.plans.common_sql import build_statement

STREAM_TRIP_INDICATORS = build_statement("""
SELECT scenario, start_regional_council, mode_group, period, end_activity_type, count(trip_id) AS trips,
       avg(km) AS mean_km, avg(duration / 3600) AS mean_hours
FROM trips GROUP BY ALL""")

STREAM_DEPARTURE_WINDOWS = build_statement(
    """
SELECT scenario, start_regional_council, window_start, count(*) AS departures, avg(duration) AS mean_seconds
FROM (SELECT *, (dep // 900 - unnest([0, 1, 2, 3])) * 900 AS window_start FROM trips) GROUP BY ALL"""
)

STREAM_JOURNEY_SESSIONS = build_statement("""
WITH starts AS (
    SELECT DISTINCT scenario, person, dep AS start_seconds FROM trips t
    WHERE NOT EXISTS (FROM trips e WHERE e.scenario = t.scenario AND e.person = t.person
                      AND e.dep < t.dep AND t.dep < e.dep + e.duration + 900)
)
SELECT t.scenario, t.person, start_seconds, max(dep + duration) AS end_seconds, count(*) AS trips,
       sum(duration)::BIGINT AS travel_seconds
FROM trips t ASOF JOIN starts s ON s.scenario = t.scenario AND s.person = t.person AND dep >= start_seconds
GROUP BY ALL""")

STREAM_TRIP_DEDUP = """
SELECT scenario, end_sa2, count(*) AS stored_rows, count(DISTINCT trip_id) AS trip_ids
FROM (SELECT DISTINCT * EXCLUDE (received_at) REPLACE (nullif(traveled_distance, 'NaN') AS traveled_distance)
      FROM joined_trips)
GROUP BY ALL"""

STREAM_VEHICLE_KM = build_statement(
    """
SELECT r.scenario, mode, boundary, region, period, coalesce(sum(total * length / 1000), 0) AS vehicle_km,
       count(*) AS link_rows
FROM link_regions r JOIN loaded_periods USING (link_no) WHERE region IS NOT NULL GROUP BY ALL"""
)

STREAM_VOLUME_UPSERT = f"""
SELECT scenario, mode, link_id, coalesce(list_sum(cells[8:9]), 0) AS am_volume,
       coalesce(list_sum(cells), 0) AS daily_volume, (24 - list_count(cells))::INT AS missing_hours
FROM (SELECT *, [nullif(cell, 'NaN') FOR cell IN [{", ".join(f"h{hour}" for hour in range(24))}]] AS cells
      FROM link_volumes)
QUALIFY row_number() OVER (
    PARTITION BY scenario, mode, link_id
    ORDER BY received_at DESC, {", ".join(f"cells[{hour + 1}] DESC NULLS LAST" for hour in range(24))}
) = 1"""

STREAM_PASSENGER_HOURS = build_statement(
    """
SELECT scenario, mode, id AS link_id, list_sum(terms[8:9]) AS am, list_sum(terms[10:15]) AS ip,
       list_sum(terms[16:19]) AS pm, list_sum(terms[1:7] || terms[20:24]) AS op, list_sum(terms) AS daily
FROM (SELECT *, [coalesce(p[i] * t[i] / 3600, 0) FOR i IN range(1, 25)] AS terms
      FROM loads JOIN times USING (scenario, mode, id) WHERE mode IN ('bus', 'rail'))"""
)

STREAM_SCENARIO_READINESS = """
WITH files AS (
    SELECT scenario, file_name, count(*) AS n, min(received_at) AS first_at,
           regexp_full_match(file_name, '(link_table|(volumes|times)_(pv|bus|rail)|passengers_(bus|rail)'
                                        || '|joined_trips|synthetic_(persons|households))[.]csv') AS needed
    FROM scenario_files GROUP BY ALL
)
SELECT scenario, count(*) FILTER (needed)::INT AS files_present, sum(n)::BIGINT AS deliveries,
       files_present = 12 AS ready,
       if(ready, date_sub('second', min(first_at) FILTER (needed), max(first_at) FILTER (needed)), NULL)
           AS wait_seconds
FROM files GROUP BY scenario"""
