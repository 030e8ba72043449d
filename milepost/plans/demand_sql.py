"""DuckDB SQL versions of the travel demand jobs that produce exact results."""

from milepost.plans.common_sql import build_statement

MODE_SHARES = build_statement("""
WITH placed AS (
    SELECT scenario, mode_group AS used, km, unnest(['regional_council', 'sa2', 'all']) AS boundary,
           unnest([start_regional_council, start_sa2, 'all']) AS region
    FROM trips WHERE mode_group IN ('pv', 'pt', 'active')
)
SELECT scenario, boundary, region, mode_group, count(*) FILTER (used = mode_group) AS trips,
       sum(if(used = mode_group, km, 0)) AS km, count(*) FILTER (used = mode_group) / count(*) AS trip_share,
       sum(if(used = mode_group, km, 0)) / nullif(sum(km), 0) AS km_share
FROM (SELECT *, unnest(['pv', 'pt', 'active']) AS mode_group FROM placed WHERE region IS NOT NULL)
GROUP BY scenario, boundary, region, mode_group""")

TRIP_DISTANCE_BANDS = build_statement("""
SELECT scenario, mode_group, band::INT AS lower_km, band::INT + 1 AS upper_km, count(*) AS trips,
       count(*) / sum(count(*)) OVER (PARTITION BY scenario, mode_group) AS share
FROM trips LEFT JOIN range(39) bands(band) ON band < km AND km <= band + 1
GROUP BY scenario, mode_group, band""")

TRIPS_UNDER_WAY = build_statement("""
SELECT scenario, start_regional_council, mode_group, at_seconds, count(*) AS trips
FROM (SELECT *, unnest(range(dep // 900 * 900, dep + duration, 900)) AS at_seconds FROM trips)
WHERE at_seconds >= dep GROUP BY ALL""")

PER_CAPITA_TRAVEL = build_statement("""
SELECT scenario, boundary, region, population, coalesce(k.vehicle_km, 0) AS vehicle_km,
       coalesce(departures, 0) AS trips, coalesce(k.vehicle_km, 0) / population AS km_per_person,
       coalesce(departures, 0) / population AS trips_per_person
FROM (SELECT scenario, boundary, region, count(*) AS population FROM persons GROUP BY ALL)
LEFT JOIN car_km k USING (scenario, boundary, region)
LEFT JOIN (SELECT scenario, boundary, region, count(*) AS departures FROM trip_ends
           WHERE trip_end = 'start' GROUP BY ALL) USING (scenario, boundary, region)
WHERE region IS NOT NULL""")

OD_MATRIX = build_statement("""
SELECT scenario, start_sa2, end_sa2, mode_group, period, count(*) AS trips, avg(km) AS mean_km,
       avg(duration / 3600) AS mean_hours
FROM trips GROUP BY ALL""")

HEAVY_OD_PAIRS = """
SELECT scenario, start_sa2, end_sa2, count(*) AS trips,
       sum(count(*)) OVER (PARTITION BY scenario)::BIGINT AS total_trips
FROM joined_trips WHERE start_sa2 <> end_sa2
GROUP BY scenario, start_sa2, end_sa2 QUALIFY trips * 1000 >= total_trips"""

HOME_BASED_TOURS = build_statement("""
SELECT scenario, person, tour_no, count(*) AS trips, sum(km) AS km, min(dep) AS start_seconds,
       max(dep + duration) AS end_seconds, count(*) FILTER (end_activity_type = 'home') > 0 AS closed,
       CASE WHEN bool_or(end_activity_type = 'work') THEN 'work'
            WHEN bool_or(end_activity_type = 'education') THEN 'education' ELSE 'other' END AS purpose
FROM (SELECT *, (SELECT count(DISTINCT h.dep)::INT + 1 FROM trips h
                 WHERE h.scenario = t.scenario AND h.person = t.person AND h.end_activity_type = 'home'
                       AND h.dep < t.dep) AS tour_no
      FROM trips t WHERE NOT contains(person, 'hgv'))
GROUP BY scenario, person, tour_no""")

TRIP_CHAIN_BREAKS = build_statement("""
SELECT scenario, person, count(*) AS trips, count(*) FILTER (start_sa2 <> came_to) AS place_breaks,
       count(*) FILTER (dep < came_at) AS time_overlaps
FROM (SELECT *, lag(end_sa2) OVER day AS came_to, lag(dep + duration) OVER day AS came_at
      FROM (SELECT DISTINCT scenario, person, dep, duration, start_sa2, end_sa2 FROM trips)
      WINDOW day AS (PARTITION BY scenario, person
                     ORDER BY dep, duration, start_sa2 NULLS FIRST, end_sa2 NULLS FIRST))
GROUP BY ALL HAVING place_breaks + time_overlaps > 0""")

COMMUTE_SELF_CONTAINMENT = build_statement("""
WITH commutes AS (
    SELECT scenario, unnest(['regional_council', 'sa2']) AS boundary,
           unnest([start_regional_council, start_sa2]) AS origin,
           unnest([end_regional_council, end_sa2]) AS destination
    FROM trips WHERE end_activity_type = 'work' AND NOT contains(person, 'hgv')
)
SELECT scenario, boundary, region, count(*) FILTER (origin = destination) AS internal,
       count(*) FILTER (destination <> region) AS outbound, count(*) FILTER (origin <> region) AS inbound,
       internal / nullif(internal + outbound, 0) AS self_containment,
       (SELECT count(*) FROM persons p
        WHERE p.scenario = c.scenario AND p.boundary = c.boundary AND p.region = c.region
              AND labour_force_status IN ('full_time', 'part_time')) AS employed
FROM (SELECT *, unnest(list_distinct([origin, destination])) AS region FROM commutes
      WHERE origin IS NOT NULL AND destination IS NOT NULL) c
GROUP BY scenario, boundary, region""")

COMMUTING_CATCHMENTS = build_statement("""
WITH RECURSIVE flows AS (
    SELECT scenario, start_sa2, end_sa2, count(*) AS n FROM trips
    WHERE end_activity_type = 'work' AND NOT contains(person, 'hgv') AND (start_sa2 || end_sa2) IS NOT NULL
    GROUP BY ALL
), arriving AS (
    SELECT scenario, sa2, sum(n)::BIGINT AS arrivals
    FROM (SELECT scenario, unnest([start_sa2, end_sa2]) AS sa2, unnest([0, n]) AS n FROM flows) GROUP BY ALL
), tops AS (
    SELECT scenario, start_sa2 AS sa2, first(end_sa2 ORDER BY n DESC, end_sa2) AS top
    FROM flows WHERE start_sa2 <> end_sa2 GROUP BY ALL
), parents AS (
    SELECT a.scenario, a.sa2, a.arrivals, b.sa2 AS parent
    FROM arriving a LEFT JOIN tops USING (scenario, sa2)
    LEFT JOIN arriving b ON b.scenario = a.scenario AND b.sa2 = top AND b.arrivals > a.arrivals
), placed AS (
    SELECT *, sa2 AS centre, 0 AS depth FROM parents WHERE parent IS NULL
    UNION ALL
    SELECT p.*, centre, depth + 1 FROM parents p JOIN placed ON placed.scenario = p.scenario AND placed.sa2 = p.parent
)
FROM placed""")
