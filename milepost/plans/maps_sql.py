"""DuckDB SQL equivalents of the map jobs that do not require reprojection."""

from milepost.plans.common_sql import build_statement

INDICATOR_MAP_FEATURES = build_statement("""
SELECT layer, ord, layers.region, max(vehicle_km) FILTER (scenario = 'base-ref') AS base_km,
       max(vehicle_km) FILTER (scenario = 'future-ref') AS future_km, future_km - base_km AS change_km
FROM layers LEFT JOIN car_km ON boundary = layer AND car_km.region = layers.region
GROUP BY layer, ord, layers.region""")

POPULATION_DENSITY = build_statement("""
WITH rings AS (
    SELECT ord, unnest(polygon) AS ring, generate_subscripts(polygon, 1) AS ring_no
    FROM (SELECT ord, unnest(geometry) AS polygon FROM zones)
), trapezoids AS (
    SELECT ord, if(ring_no = 1, 1, -1) * abs(list_sum([
        (ring[i % len(ring) + 1][1] - ring[i][1]) * (ring[i % len(ring) + 1][2] + ring[i][2] - 2 * ring[1][2]) / 2
        FOR i IN range(1, len(ring) + 1)])) AS square_metres
    FROM rings
), areas AS (
    SELECT unnest((SELECT list(DISTINCT scenario) FROM synthetic_persons)) AS scenario, sa22018_v1 AS sa2,
           sa22018__1 AS region, coalesce(sum(square_metres), 0) / 1e6 AS area_km2
    FROM zones LEFT JOIN trapezoids USING (ord) GROUP BY sa22018_v1, sa22018__1
)
SELECT *, if(area_km2 > 0, population / area_km2, NULL) AS per_km2
FROM (SELECT *, (SELECT count(*) FROM synthetic_persons p WHERE p.scenario = a.scenario AND p.sa2 = a.sa2)
                    AS population
      FROM areas a)""")
