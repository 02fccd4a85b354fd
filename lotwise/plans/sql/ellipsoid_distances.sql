SELECT carpark_no, station_id, distance_km
FROM $first_position JOIN $near_gauges USING (latitude, longitude)
