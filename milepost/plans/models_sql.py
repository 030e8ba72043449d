"""DuckDB SQL equivalents of the least-squares regression jobs."""

from milepost.plans.common_sql import build_statement

TRIP_GENERATION_MODEL = build_statement("""
WITH zone_residents AS (
    SELECT scenario, unnest(['work', 'education']) AS purpose, region,
           unnest([count(*) FILTER (labour_force_status IN ('full_time', 'part_time')),
                   count(*) FILTER (student_status IN ('full_time_school', 'full_time_tertiary',
                                                       'part_time_tertiary'))]) AS residents
    FROM persons WHERE boundary = 'sa2' AND region IS NOT NULL GROUP BY scenario, region
), points AS (
    SELECT *, (SELECT count(*) FROM trips t WHERE t.scenario = z.scenario AND start_sa2 = region
               AND end_activity_type = purpose AND NOT contains(person, 'hgv')) AS trips
    FROM zone_residents z
)
SELECT scenario, purpose, region AS sa2, residents, trips,
       nullif(regr_slope(trips, residents) OVER fit, 'NaN') AS slope,
       avg(trips) OVER fit + slope * (residents - avg(residents) OVER fit) AS predicted
FROM points WINDOW fit AS (PARTITION BY scenario, purpose)""")

VOLUME_DELAY_FIT = build_statement("""
WITH points AS (
    SELECT scenario, regional_council, ln(volume / capacity) AS x, ln(seconds / free - 1) AS y
    FROM (SELECT *, t[hour + 1] AS seconds, list_min([each FOR each IN t IF each > 0]) AS free
          FROM loaded_hours JOIN times USING (scenario, mode, id))
    WHERE mode = 'pv' AND capacity > 0 AND regional_council IS NOT NULL AND volume >= capacity / 2
          AND seconds > free
)
SELECT scenario, regional_council, count(*) AS points,
       if(min(x) < max(x), exp(regr_intercept(y, x)), NULL) AS alpha,
       if(min(x) < max(x), regr_slope(y, x), NULL) AS beta
FROM points GROUP BY ALL HAVING count(*) >= 30""")
