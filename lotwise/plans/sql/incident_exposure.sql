SELECT carpark_no, count(incident_time) AS n_incidents,
       count(DISTINCT incident_time::DATE) AS n_days, max(incident_time) AS last_incident_time
FROM $first_position
LEFT JOIN $near_positions USING (latitude, longitude)
LEFT JOIN $stream_distinct_incidents AS i
    ON i.latitude = near_latitude AND i.longitude = near_longitude
GROUP BY ALL
