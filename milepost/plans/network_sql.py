"""DuckDB SQL equivalents of the network jobs."""

from milepost.plans.common_sql import build_statement

LINK_HOURLY_MEASURES = build_statement("""
SELECT scenario, mode, id, hour::INT AS hour, period, volume * length / 1000 AS vehicle_km,
       volume * seconds / 3600 AS vehicle_hours, passengers * length / 1000 AS passenger_km,
       passengers * seconds / 3600 AS passenger_hours,
       CASE WHEN capacity <> 0 THEN volume / capacity
            WHEN capacity = 0 AND volume > 0 THEN 'Infinity'::DOUBLE END AS vc_ratio
FROM joined_hours JOIN hours USING (hour)""")

CONGESTED_LINKS = build_statement("""
SELECT scenario, id, regional_council, sa2, period, threshold, total AS volume, mean_vc
FROM (SELECT *, unnest([0.8, 1.0]::DOUBLE[]) AS threshold FROM loaded_periods WHERE mode = 'pv')
WHERE mean_vc > threshold""")

CONGESTION_SPELLS = build_statement("""
WITH busy AS (
    SELECT scenario, id, hour, max(volume / capacity) AS vc FROM loaded_hours
    WHERE mode = 'pv' AND capacity > 0 GROUP BY ALL HAVING vc > 0.8
)
SELECT scenario, id, min(hour)::INT AS first_hour, max(hour)::INT AS last_hour, count(*)::INT AS hours,
       max(vc) AS peak_vc
FROM (SELECT *, hour - row_number() OVER (PARTITION BY scenario, id ORDER BY hour) AS spell FROM busy)
GROUP BY scenario, id, spell""")

TOP_BOTTLENECKS = build_statement("""
WITH excess AS (
    SELECT row_no, scenario, regional_council, id, sum(volume - capacity) AS vehicles FROM loaded_hours
    WHERE mode = 'pv' AND capacity > 0 AND regional_council IS NOT NULL AND volume > capacity GROUP BY ALL
)
SELECT scenario, regional_council,
       row_number() OVER (PARTITION BY scenario, regional_council ORDER BY max(vehicles) DESC, id)::INT AS rank,
       id, max(vehicles) AS excess_vehicles
FROM excess GROUP BY scenario, regional_council, id QUALIFY rank <= 20""")

MIXED_TRAFFIC_CONGESTION = build_statement("""
WITH by_mode AS (
    SELECT link_no, period, mode, max(total) AS volume FROM loaded_periods
    WHERE mode IN ('pv', 'freight', 'bus') GROUP BY ALL
), traffic AS (
    SELECT link_no, period, sum(volume) AS mixed, sum(volume) FILTER (mode = 'pv') AS pv FROM by_mode GROUP BY ALL
), roads AS (
    SELECT *, unnest(['AM', 'IP', 'PM', 'OP', 'Daily']) AS period, unnest([2, 6, 4, 12, 24]) AS hours
    FROM (SELECT *, unnest([0.8, 1.0]::DOUBLE[]) AS threshold FROM links WHERE capacity > 0)
)
SELECT scenario, regional_council, period, threshold, coalesce(sum(length / 1000), 0) AS road_km,
       coalesce(sum(length / 1000) FILTER (mixed / (capacity * hours) > threshold), 0) AS mixed_congested_km,
       coalesce(sum(length / 1000) FILTER (pv / (capacity * hours) > threshold), 0) AS pv_congested_km
FROM roads LEFT JOIN traffic USING (link_no, period) GROUP BY ALL""")

NETWORK_SPEEDS_AND_DELAY = build_statement("""
SELECT scenario, mode, sa2, period, sum(volume * length / 1000) AS vehicle_km,
       sum(volume * seconds / 3600) AS vehicle_hours, sum(volume * (seconds - free) / 3600) AS delay_hours,
       vehicle_km / vehicle_hours AS speed_kmh
FROM (SELECT *, t[hour + 1] AS seconds, list_min([each FOR each IN t IF each > 0]) AS free
      FROM loaded_hours JOIN times USING (scenario, mode, id))
JOIN period_hours USING (hour)
WHERE volume > 0 AND seconds > 0 AND length > 0
GROUP BY scenario, mode, sa2, period""")

TRANSIT_OCCUPANCY = build_statement("""
SELECT scenario, mode, regional_council, period, sum(volume * length / 1000) AS service_km,
       sum(p[hour + 1] * length / 1000) AS passenger_km, passenger_km / service_km AS mean_occupancy,
       max(p[hour + 1] / volume) AS peak_occupancy
FROM loaded_hours JOIN loads USING (scenario, mode, id) JOIN period_hours USING (hour)
WHERE mode IN ('bus', 'rail') AND volume > 0 AND length > 0 AND p[hour + 1] IS NOT NULL
GROUP BY scenario, mode, regional_council, period""")

REGIONAL_PEAK_HOURS = build_statement(
    """
WITH sums AS (
    SELECT scenario, mode, sa2, hour, coalesce(sum(volume), 0) AS volume FROM loaded_hours
    WHERE sa2 IS NOT NULL GROUP BY ALL
)
SELECT scenario, mode, sa2, hour::INT AS peak_hour, period, volume AS peak_volume,
       sum(volume) OVER zone_day AS daily_volume, volume / daily_volume AS peak_share
FROM sums JOIN hours USING (hour)
WINDOW zone_day AS (PARTITION BY scenario, mode, sa2)
QUALIFY daily_volume > 0 AND row_number() OVER (zone_day ORDER BY volume DESC, hour) = 1"""
)
