WITH polled AS (
    SELECT *, (weekday_rate, weekday_min, satday_rate, satday_min, park_capacity) AS terms
    FROM tariffs
    WHERE veh_cat = 'Car' AND carpark_no || start_time || end_time IS NOT NULL
    QUALIFY row_ord = max(row_ord) OVER (PARTITION BY carpark_no, start_time, end_time, ingested_at)
), changed AS (
    SELECT * FROM polled
    QUALIFY terms IS DISTINCT FROM
        lag(terms) OVER (PARTITION BY carpark_no, start_time, end_time ORDER BY ingested_at)
)
SELECT carpark_no, start_time, end_time, ingested_at AS valid_from,
       lead(ingested_at) OVER (PARTITION BY carpark_no, start_time, end_time ORDER BY ingested_at)
           AS valid_to,
       weekday_rate, weekday_min, satday_rate, satday_min, park_capacity
FROM changed
