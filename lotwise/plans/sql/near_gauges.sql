SELECT n.latitude, n.longitude, station_id, min(distance_km) AS distance_km
FROM $near_positions AS n
JOIN $station_positions AS s ON s.latitude = near_latitude AND s.longitude = near_longitude
GROUP BY ALL
