"""DuckDB SQL equivalents of the ingestion jobs that do not parse CSV."""

from milepost.plans.common_sql import build_statement

SCENARIO_FOLDER_SYNC = """
SELECT scenario, file_name, file_id, count(*) OVER file AS deliveries, strlen(content) AS size_bytes,
       sha256(content) AS sha256
FROM scenario_files WINDOW file AS (PARTITION BY scenario, file_name)
QUALIFY row_number() OVER (file ORDER BY received_at DESC, file_id DESC) = 1"""

PREPARE_TRIPS = build_statement("""
SELECT scenario, trip_id, person, dep / 3600 AS dep_hours, duration / 3600 AS trav_hours, period,
       km AS distance_km, mode_group, end_activity_type, start_regional_council, end_regional_council,
       start_sa2, end_sa2
FROM trips""")

REJECTED_TRIPS = build_statement("""
SELECT scenario, trip_id, person, dep_time, trav_time,
       if(isfinite(traveled_distance), traveled_distance, NULL) AS traveled_distance, reason
FROM checked_trips WHERE reason IS NOT NULL""")
