SELECT place, carpark_no, carpark_name, latitude, longitude,
       'Available Lots: ' || available_lots AS label
FROM $top_available
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
