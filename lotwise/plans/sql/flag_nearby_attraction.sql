WITH flagged AS (
    SELECT a.row_ord
    FROM availability a
    JOIN $near_positions USING (latitude, longitude)
    JOIN attractions e ON e.latitude = near_latitude AND e.longitude = near_longitude
    WHERE seen_at BETWEEN observed_at - INTERVAL 8 HOUR AND observed_at
)
SELECT row_ord, carpark_no, observed_at, row_ord IN (FROM flagged) AS has_nearby_event
FROM availability
