"""DuckDB SQL queries for the expected final state of the stored reports."""

from milepost.plans.reports_sql import (
    ASSIGNMENT_REPORT,
    DEMOGRAPHICS_REPORT,
    TRIP_REPORT,
)

REPORT_STORE_UPSERT = f"""
WITH early_trips AS (FROM joined_trips WHERE received_at < '2024-05-09 12:00:00'),
early AS (WITH joined_trips AS (FROM early_trips) FROM ({TRIP_REPORT})),
republished AS (SELECT DISTINCT scenario FROM joined_trips WHERE received_at >= '2024-05-09 12:00:00')
SELECT final.*, replaced.value AS previous_value, if(final.scenario IN (FROM republished), 2, 1) AS publication
FROM ({TRIP_REPORT}) final
LEFT JOIN (FROM early SEMI JOIN republished USING (scenario)) replaced
    ON replaced.scenario = final.scenario AND replaced.metric_group = final.metric_group
    AND replaced.region IS NOT DISTINCT FROM final.region AND replaced.metric = final.metric
    AND replaced.time_period = final.time_period AND replaced.mode = final.mode"""

RESUMABLE_SCENARIO_BATCH = f"""
SELECT scenario, family, count(*) AS report_rows, count(*) - count(value) AS null_values,
       count(DISTINCT [boundaries, region]) AS regions, sum(value) AS value_sum
FROM (SELECT *, 'assignment' AS family FROM ({ASSIGNMENT_REPORT})
      UNION ALL SELECT *, 'trips' FROM ({TRIP_REPORT})
      UNION ALL SELECT *, 'demographics' FROM ({DEMOGRAPHICS_REPORT}))
GROUP BY ALL"""
