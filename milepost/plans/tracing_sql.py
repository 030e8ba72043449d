"""DuckDB SQL equivalents of the tracing jobs."""

from milepost.plans.common_sql import build_statement
from milepost.plans.indicators_sql import network_cells_cte
from milepost.plans.ingest_sql import PREPARE_TRIPS
from milepost.plans.network_sql import LINK_HOURLY_MEASURES

_LOADED_LINK = (
    "scenario, mode, id, length, capacity, list_count(v)::INT AS hours_with_volume"
)
_TIMED_LINK = f"{_LOADED_LINK}, coalesce(list_count(t), 0)::INT AS hours_with_seconds"

LINKS_WITH_VOLUMES = build_statement(f"SELECT {_LOADED_LINK} FROM loaded")

LINKS_WITH_TIMES = build_statement(
    f"SELECT {_TIMED_LINK} FROM loaded LEFT JOIN times USING (scenario, mode, id)"
)

LINKS_WITH_PASSENGERS = build_statement(f"""
SELECT {_TIMED_LINK}, coalesce(list_count(p), 0)::INT AS hours_with_passengers
FROM joined WHERE mode IN ('bus', 'rail')""")

LINK_VEHICLE_KM = (
    f"SELECT scenario, mode, id, hour, vehicle_km FROM ({LINK_HOURLY_MEASURES})"
)

LINK_VC_RATIO = (
    f"SELECT scenario, mode, id, hour, vc_ratio FROM ({LINK_HOURLY_MEASURES})"
)

LINK_VEHICLE_HOURS = (
    f"SELECT scenario, mode, id, hour, vehicle_hours FROM ({LINK_HOURLY_MEASURES})"
)

LINK_PASSENGER_KM = f"""
SELECT scenario, mode, id, hour, passenger_km FROM ({LINK_HOURLY_MEASURES}) WHERE mode IN ('bus', 'rail')"""

LINK_PASSENGER_HOURS = f"""
SELECT scenario, mode, id, hour, passenger_hours FROM ({LINK_HOURLY_MEASURES}) WHERE mode IN ('bus', 'rail')"""

LINK_LANE_LENGTH = build_statement(
    "SELECT scenario, id, length, lanes, length * lanes AS lane_metres FROM links"
)

HOUR_PERIODS = build_statement(
    """
SELECT scenario, mode, id, period, hour::INT AS hour, volume
FROM (SELECT *, unnest(range(24)) AS hour, unnest(v) AS volume FROM volumes) JOIN period_hours USING (hour)"""
)

LINK_PERIOD_VC = build_statement(
    """
SELECT scenario, id, regional_council, sa2, period, total AS volume, mean_vc FROM loaded_periods WHERE mode = 'pv'"""
)

CONGESTED_TOTALS = build_statement(f"""{network_cells_cte("pv")}
SELECT scenario, boundary, region, period, threshold, measure, sum(amount) AS total,
       sum(amount) FILTER (if(capacity = 0, volume > 0, volume / (capacity * hours) > threshold)) AS congested
FROM (SELECT *, unnest(['road_km', 'vehicle_km', 'vehicle_hours']) AS measure,
             unnest([metres / 1000, km, time]) AS amount
      FROM (SELECT *, unnest([0.8, 1.0]::DOUBLE[]) AS threshold FROM cells WHERE row_no IS NOT NULL))
GROUP BY ALL""")

NETWORK_REGIONS = build_statement(
    "SELECT DISTINCT scenario, boundary, region FROM link_regions"
)

NETWORK_SIZE = build_statement("""
SELECT scenario, boundary, region, count(*) AS links, coalesce(sum(length), 0) / 1000 AS km
FROM link_regions WHERE region IS NOT NULL GROUP BY ALL""")

NETWORK_COVERAGE = build_statement("""
SELECT r.scenario, boundary, region, r.mode, count(row_no) AS loaded_links
FROM (SELECT *, unnest(['pv', 'bus', 'rail']) AS mode FROM link_regions) r
LEFT JOIN loaded l ON l.link_no = r.link_no AND l.mode = r.mode AND region IS NOT NULL
GROUP BY ALL""")

NETWORK_COVERAGE_REPORT = f"""
SELECT scenario, 'Coverage' AS metric_group, boundary AS boundaries, region, 'Loaded Links' AS metric,
       NULL::VARCHAR AS time_period, mode, loaded_links::DOUBLE AS value
FROM ({NETWORK_COVERAGE})"""

TRIP_CLOCK_HOURS = build_statement(
    """
SELECT scenario, trip_id, dep_time, trav_time, dep / 3600 AS dep_hours, duration / 3600 AS trav_hours FROM trips"""
)

TRIP_PERIOD = build_statement("SELECT scenario, trip_id, dep_time, period FROM trips")

TRIP_DISTANCE_KM = build_statement(
    "SELECT scenario, trip_id, traveled_distance, km AS distance_km FROM trips"
)

TRIPS_IN_DISTANCE_BANDS = build_statement("""
SELECT scenario, trip_id, traveled_distance, km AS distance_km, band::INT AS lower_km, band::INT + 1 AS upper_km
FROM trips LEFT JOIN range(39) bands(band) ON band < km AND km <= band + 1""")

FREIGHT_OVERRIDE = build_statement("""
SELECT scenario, trip_id, person, longest_distance_mode,
       if(contains(person, 'hgv'), 'freight', longest_distance_mode) AS mode
FROM trips""")

TRIP_MODE_GROUP = build_statement(
    """
SELECT scenario, longest_distance_mode, mode_group, count(*) AS trips FROM trips GROUP BY ALL"""
)

REPORTED_TRIPS = f"""
FROM ({PREPARE_TRIPS})
WHERE mode_group <> 'freight' AND period IS NOT NULL AND end_activity_type IN ('work', 'education')"""

TRIP_REGIONS = build_statement("""
SELECT scenario, boundary, region, count(*) AS trip_ends,
       count(period) FILTER (mode_group <> 'freight' AND end_activity_type IN ('work', 'education')) AS reported_ends
FROM trip_ends GROUP BY ALL""")

REGIONS_WITHOUT_TRIPS = (
    f"FROM ({TRIP_REGIONS}) WHERE reported_ends = 0 OR region IS NULL"
)

ZONE_NAMES = build_statement("""
SELECT sa22018_v1 AS code, sa22018__1 AS name, count(sa2) AS residents
FROM zones LEFT JOIN synthetic_persons ON sa2 = sa22018_v1 GROUP BY ALL""")

PERSONS_WITH_COUNCILS = build_statement("""
SELECT scenario, person_id, code AS area_code, region AS regional_council
FROM persons WHERE boundary = 'regional_council'""")

HOUSEHOLDS_WITH_ZONES = build_statement(
    """
SELECT scenario, household_id, code AS area_code, region AS sa2 FROM households WHERE boundary = 'sa2'"""
)
