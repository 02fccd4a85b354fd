SELECT carpark_no, veh_cat, start_time, end_time, weekday_rate, weekday_min, satday_rate,
       satday_min, sun_ph_rate, park_capacity, ingested_at, row_ord
FROM tariffs
WHERE carpark_no || veh_cat || start_time || end_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY carpark_no, veh_cat, start_time, end_time
    ORDER BY ingested_at DESC, row_ord DESC) = 1
