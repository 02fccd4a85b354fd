SELECT first(row_ord ORDER BY ingested_at, row_ord) AS row_ord, carpark_no, start_time, end_time,
       weekday_rate, weekday_min, satday_rate, satday_min, park_capacity, latitude, longitude,
       min(ingested_at) AS first_seen, max(ingested_at) AS last_seen, count(*) AS copies
FROM tariffs
WHERE veh_cat = 'Car'
GROUP BY ALL
