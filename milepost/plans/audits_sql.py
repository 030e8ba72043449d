"""DuckDB reference queries for the audit jobs."""

from milepost.plans.common_sql import build_statement

LINK_JOIN_AUDIT = build_statement("""
WITH ids AS (
    SELECT scenario, mode, id, count(*) AS n_volumes,
           (SELECT count(*) FROM links l WHERE (l.scenario, l.id) = (v.scenario, v.id)) AS n_links,
           (SELECT count(*) FROM times x WHERE (x.scenario, x.mode, x.id) = (v.scenario, v.mode, v.id)) AS n_times,
           (SELECT count(*) FROM loads x WHERE (x.scenario, x.mode, x.id) = (v.scenario, v.mode, v.id)) AS n_loads
    FROM volumes v GROUP BY scenario, mode, id
)
SELECT scenario, mode, sum(n_volumes)::BIGINT AS volume_rows, count(*) FILTER (n_links = 0) AS stray_ids,
       (SELECT count(DISTINCT id) FROM links l WHERE l.scenario = ids.scenario
        AND l.id NOT IN (SELECT id FROM volumes v WHERE v.scenario = ids.scenario AND v.mode = ids.mode))
           AS unloaded_ids,
       count(*) FILTER (n_links > 0 AND n_times = 0) AS ids_without_times,
       if(mode IN ('bus', 'rail'), count(*) FILTER (n_links > 0 AND n_loads = 0), NULL) AS ids_without_passengers,
       count(*) FILTER (n_links > 0 AND greatest(n_links, n_volumes, n_times, n_loads) > 1) AS repeated_ids,
       (SELECT count(*) FROM joined j WHERE j.scenario = ids.scenario AND j.mode = ids.mode) AS joined_rows
FROM ids GROUP BY scenario, mode""")

REGIONS_WITHOUT_DATA = build_statement("""
SELECT scenario, mode, boundary, region, count(DISTINCT id) AS links
FROM (SELECT *, unnest(['pv', 'freight', 'bus', 'rail']) AS mode FROM link_regions WHERE region IS NOT NULL)
LEFT JOIN volumes USING (scenario, mode, id)
GROUP BY ALL HAVING count(v) = 0""")

AREA_CODE_AUDIT = build_statement("""
SELECT scenario, source, boundary, code,
       CASE WHEN code IS NULL THEN 'null_code' WHEN listed THEN 'null_name' ELSE 'unknown_code' END AS reason,
       count(*) AS row_count, count(*) / any_value(total) AS share
FROM (SELECT *, count(*) OVER (PARTITION BY scenario, source, boundary) AS total FROM residents)
LEFT JOIN area_names USING (boundary, code)
WHERE region IS NULL GROUP BY ALL""")

REGION_NAME_AUDIT = build_statement("""
WITH used AS (
    SELECT scenario, 'link' AS source, boundary, region FROM link_regions
    UNION ALL
    SELECT scenario, unnest(['trip_start', 'trip_end', 'trip_start', 'trip_end']),
           unnest(['regional_council', 'regional_council', 'sa2', 'sa2']),
           unnest([start_regional_council, end_regional_council, start_sa2, end_sa2])
    FROM joined_trips
)
SELECT scenario, source, boundary, region, count(*) AS row_count,
       (SELECT min(m.region) FROM layers m WHERE layer = boundary
        AND lower(nfc_normalize(trim(m.region, ' '))) = lower(nfc_normalize(trim(used.region, ' ')))) AS suggestion
FROM used ANTI JOIN layers ON layer = boundary AND layers.region = used.region
WHERE region IS NOT NULL GROUP BY scenario, source, boundary, region""")

TRIP_REPORT_COVERAGE = build_statement("""
SELECT scenario, outcome, count(*) AS trips, count(*) / sum(count(*)) OVER (PARTITION BY scenario) AS share
FROM (
    SELECT scenario, 'invalid' AS outcome FROM checked_trips WHERE reason IS NOT NULL
    UNION ALL
    SELECT scenario,
           CASE WHEN mode_group = 'freight' THEN 'freight' WHEN mode_group IS NULL THEN 'unknown_mode'
                WHEN dep >= 24 * 3600 THEN 'after_midnight'
                WHEN (end_activity_type IN ('work', 'education')) IS NOT TRUE THEN 'other_purpose'
                WHEN trip_id IS NULL THEN 'no_trip_id'
                WHEN (start_regional_council || end_regional_council || start_sa2 || end_sa2) IS NULL
                    THEN 'missing_region'
                ELSE 'reported' END
    FROM trips
)
GROUP BY scenario, outcome""")

BOUNDARY_TOTAL_RECONCILIATION = build_statement("""
SELECT scenario, measure, boundary, sum(amount) AS total,
       coalesce(sum(amount) FILTER (region IS NOT NULL), 0) AS assigned,
       coalesce(sum(amount) FILTER (region IS NULL), 0) AS unassigned, count(DISTINCT region) AS regions
FROM (SELECT scenario, 'vehicle_km' AS measure, boundary, region, vehicle_km AS amount
      FROM car_km WHERE joined_rows > 0
      UNION ALL SELECT scenario, 'population', boundary, region, 1 FROM persons)
GROUP BY ALL""")
