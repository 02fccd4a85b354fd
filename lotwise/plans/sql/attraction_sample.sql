SELECT row_ord, attraction_name, attraction_type, description, latitude, longitude, ticketed,
       rating, nearest_mrt, seen_at
FROM attractions
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
ORDER BY ingested_at, row_ord
LIMIT 20
