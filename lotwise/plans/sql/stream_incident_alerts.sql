SELECT a.row_ord, carpark_no, observed_at, max(incident_time) AS last_incident_time
FROM availability a
JOIN $near_positions USING (latitude, longitude)
JOIN incidents i ON i.latitude = near_latitude AND i.longitude = near_longitude
WHERE lot_type = 'C' AND lots_available <= 0
  AND incident_time BETWEEN observed_at - INTERVAL 3 HOUR AND observed_at
GROUP BY ALL
