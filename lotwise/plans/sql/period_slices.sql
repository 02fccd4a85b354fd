WITH periods(period_name, starts, ends) AS (
    VALUES ('history', TIMESTAMP '2025-01-01', TIMESTAMP '2025-04-22'),
           ('update', TIMESTAMP '2025-04-22', TIMESTAMP '2025-04-29'),
           ('holdout', TIMESTAMP '2025-04-22', TIMESTAMP '2025-04-25')
), slices AS (
    SELECT *,
           unnest(['availability', 'tariffs', 'rainfall', 'attractions', 'incidents', 'holidays'])
               AS table_name
    FROM periods
), inputs(source, time) AS (
    SELECT 'availability', observed_at FROM availability WHERE lot_type = 'C'
    UNION ALL SELECT 'rainfall', read_at FROM rainfall
    UNION ALL SELECT 'attractions', seen_at FROM attractions
    UNION ALL SELECT 'incidents', incident_time FROM incidents
    UNION ALL SELECT 'tariffs', NULL FROM tariffs WHERE veh_cat = 'Car'
    UNION ALL SELECT 'holidays', NULL FROM holidays
)
SELECT period_name, table_name, count(source) AS n_rows, min(time) AS first_time,
       max(time) AS last_time
FROM slices LEFT JOIN inputs ON source = table_name AND CASE
    WHEN source IN ('tariffs', 'holidays') THEN true
    WHEN source = 'availability' THEN time >= starts AND time < ends
    ELSE time >= starts - INTERVAL 8 HOUR AND time < ends + INTERVAL 1 HOUR END
GROUP BY ALL
