WITH checked(table_name, is_car, has_time, position, has_lots) AS (
    SELECT 'availability', lot_type = 'C', observed_at IS NOT NULL, latitude + longitude,
           lots_available IS NOT NULL
    FROM availability
    UNION ALL
    SELECT 'tariffs', veh_cat = 'Car', true, latitude + longitude, true FROM tariffs
    UNION ALL
    SELECT 'rainfall', true, read_at IS NOT NULL, latitude + longitude, true FROM rainfall
    UNION ALL
    SELECT 'attractions', true, seen_at IS NOT NULL, latitude + longitude, true FROM attractions
    UNION ALL
    SELECT 'incidents', true, incident_time IS NOT NULL, latitude + longitude, true FROM incidents
    UNION ALL
    SELECT 'holidays', true, holiday_date IS NOT NULL, 0, true FROM holidays
)
SELECT table_name,
       CASE WHEN is_car IS NOT TRUE THEN 'not_car'
            WHEN NOT has_time THEN 'no_time'
            WHEN position IS NULL THEN 'no_position'
            WHEN NOT has_lots THEN 'no_lots'
            ELSE 'kept' END AS outcome,
       count(*) AS n_rows
FROM checked
GROUP BY ALL
