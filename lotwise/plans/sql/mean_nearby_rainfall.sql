WITH means AS (
    SELECT a.row_ord, avg(rainfall_amount) AS mean_amount
    FROM availability a
    JOIN $near_gauges USING (latitude, longitude)
    JOIN rainfall r USING (station_id)
    WHERE r.latitude IS NOT NULL AND r.longitude IS NOT NULL
      AND read_at BETWEEN observed_at - INTERVAL 1 HOUR AND observed_at + INTERVAL 1 HOUR
    GROUP BY ALL
)
SELECT row_ord, carpark_no, observed_at, coalesce(mean_amount, 0) AS rainfall
FROM availability LEFT JOIN means USING (row_ord)
