SELECT carpark_no, latitude, longitude, min(distance_m) AS nearest_m
FROM $first_position LEFT JOIN $site_distances USING (carpark_no)
GROUP BY ALL
