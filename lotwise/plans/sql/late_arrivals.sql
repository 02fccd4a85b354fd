WITH delays(table_name, delay) AS (
    SELECT 'availability', ingested_at - observed_at FROM availability
    UNION ALL SELECT 'rainfall', ingested_at - read_at FROM rainfall
    UNION ALL SELECT 'attractions', ingested_at - seen_at FROM attractions
    UNION ALL SELECT 'incidents', ingested_at - incident_time FROM incidents
), ranked AS (
    SELECT table_name, greatest(0, floor(epoch(delay) / 86400))::INT AS days_late,
           cume_dist() OVER (PARTITION BY table_name ORDER BY days_late) AS complete_share
    FROM delays
    WHERE delay IS NOT NULL
)
SELECT table_name, days_late, count(*) AS n_rows, complete_share FROM ranked GROUP BY ALL
