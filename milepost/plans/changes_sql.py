"""DuckDB SQL queries that compare two scenarios."""

from milepost.plans.common_sql import build_statement
from milepost.plans.demand_sql import OD_MATRIX
from milepost.plans.reports_sql import ALL_INDICATORS, SCENARIO_REPORT

SCENARIO_DELTAS = f"""
SELECT *,
       if(abs(future_ref - base_ref) <= 1e-9 * greatest(abs(base_ref), abs(future_ref)), 0, future_ref - base_ref)
           AS change,
       change / nullif(abs(base_ref), 0) AS relative_change
FROM ({SCENARIO_REPORT})"""

DROPPED_REPORT_KEYS = f"""
SELECT metric_group, boundaries, region, metric, time_period, mode, scenario AS only_in, value
FROM ({ALL_INDICATORS}) WHERE scenario IN ('base-ref', 'future-ref')
QUALIFY count(*) OVER (PARTITION BY metric_group, boundaries, region, metric, time_period, mode) = 1"""

NETWORK_CHANGES = build_statement("""
WITH ids AS (
    SELECT scenario, id, max(length) AS length, max(capacity) AS capacity, max(lanes) AS lanes
    FROM links GROUP BY ALL
)
SELECT id, CASE WHEN b.scenario IS NULL THEN 'added' WHEN f.scenario IS NULL THEN 'removed' ELSE 'altered' END
           AS change,
       b.length AS base_length, f.length AS future_length, b.capacity AS base_capacity,
       f.capacity AS future_capacity, b.lanes AS base_lanes, f.lanes AS future_lanes
FROM (FROM ids WHERE scenario = 'base-ref') b FULL JOIN (FROM ids WHERE scenario = 'future-ref') f USING (id)
WHERE change <> 'altered' OR b.length IS DISTINCT FROM f.length OR b.capacity IS DISTINCT FROM f.capacity
      OR b.lanes IS DISTINCT FROM f.lanes""")

LINK_VOLUME_CHANGES = build_statement("""
WITH flows AS (
    SELECT scenario, mode, id, v, period, avg(coalesce(v[hour + 1], 0)) AS flow
    FROM (SELECT *, unnest(range(24)) AS hour FROM volumes WHERE scenario IN ('base-ref', 'future-ref'))
    JOIN period_hours USING (hour) GROUP BY ALL
)
SELECT id AS link_id, mode, period, coalesce(max(flow) FILTER (scenario = 'base-ref'), 0) AS base_flow,
       coalesce(max(flow) FILTER (scenario = 'future-ref'), 0) AS future_flow, future_flow - base_flow AS change,
       CASE WHEN base_flow + future_flow > 0 THEN sqrt(2 * change * change / (base_flow + future_flow)) END AS geh
FROM flows GROUP BY id, mode, period""")

TOP_REGIONAL_CHANGES = build_statement("""
WITH counts AS (
    SELECT mode_group, end_sa2 AS sa2, count(*) FILTER (scenario = 'base-ref') AS base_trips,
           count(*) FILTER (scenario = 'future-ref') AS future_trips, future_trips - base_trips AS change
    FROM trips WHERE mode_group IS NOT NULL AND end_sa2 IS NOT NULL GROUP BY mode_group, end_sa2
)
SELECT mode_group, if(change > 0, 'rise', 'fall') AS direction,
       row_number() OVER (PARTITION BY mode_group, change > 0 ORDER BY abs(change) DESC, sa2)::INT AS rank,
       sa2, base_trips, future_trips, change
FROM counts WHERE change <> 0 QUALIFY rank <= 10""")

MODE_SHIFT_MATRIX = build_statement(
    """
WITH single AS (FROM trips QUALIFY count(*) OVER (PARTITION BY scenario, trip_id) = 1)
SELECT b.mode_group AS base_group, f.mode_group AS future_group, count(*) AS trips,
       count(*) / sum(count(*)) OVER (PARTITION BY b.mode_group) AS share,
       avg(f.duration - b.duration) AS mean_change_seconds
FROM single b JOIN single f USING (trip_id)
WHERE b.scenario = 'base-ref' AND f.scenario = 'future-ref' GROUP BY b.mode_group, f.mode_group"""
)

TRAVEL_TIME_WINNERS_BY_INCOME = build_statement("""
WITH days AS (SELECT scenario, person, sum(duration) AS seconds FROM trips GROUP BY ALL),
bands AS (
    SELECT person_id AS person, min(income_band) AS income_band
    FROM synthetic_persons LEFT JOIN synthetic_households USING (scenario, household_id)
    WHERE scenario = 'base-ref' GROUP BY ALL
)
SELECT income_band, count(*) AS persons, count(*) FILTER (f.seconds < b.seconds) AS winners,
       count(*) FILTER (f.seconds > b.seconds) AS losers, avg(f.seconds - b.seconds) AS mean_change_seconds
FROM days b JOIN days f USING (person) JOIN bands USING (person)
WHERE b.scenario = 'base-ref' AND f.scenario = 'future-ref' GROUP BY ALL""")

TRAVEL_TIME_BENEFITS = f"""
WITH cells AS (FROM ({OD_MATRIX}) WHERE scenario IN ('base-ref', 'future-ref')),
compared AS (
    SELECT b.start_sa2, b.mode_group, b.trips + f.trips AS both_trips, b.mean_hours - f.mean_hours AS saving,
           if(abs(saving) < 1e-9, 0, saving) * both_trips / 2 AS benefit
    FROM cells b JOIN cells f USING (start_sa2, end_sa2, mode_group)
    WHERE b.scenario = 'base-ref' AND f.scenario = 'future-ref' AND b.period IS NOT DISTINCT FROM f.period
)
SELECT start_sa2, mode_group,
       sum(if(scenario = 'base-ref', trips, 0))::BIGINT AS base_trips,
       sum(if(scenario = 'future-ref', trips, 0))::BIGINT AS future_trips,
       coalesce(sum(both_trips), 0)::BIGINT AS compared_trips,
       sum(greatest(benefit, 0)) AS gained_hours, sum(greatest(-benefit, 0)) AS lost_hours
FROM (FROM cells UNION ALL BY NAME FROM compared) GROUP BY ALL"""
