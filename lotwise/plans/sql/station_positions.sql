SELECT station_id, latitude, longitude, count(*) AS n_readings, min(read_at) AS first_read_at,
       max(read_at) AS last_read_at
FROM rainfall
WHERE station_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
  AND read_at IS NOT NULL
GROUP BY ALL
