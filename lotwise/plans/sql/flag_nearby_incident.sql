WITH flagged AS (
    SELECT a.row_ord
    FROM availability a
    JOIN $near_positions USING (latitude, longitude)
    JOIN incidents e ON e.latitude = near_latitude AND e.longitude = near_longitude
    WHERE incident_time BETWEEN observed_at - INTERVAL 3 HOUR AND observed_at
)
SELECT row_ord, carpark_no, observed_at, row_ord IN (FROM flagged) AS is_traffic
FROM availability
