SELECT row_ord, carpark_no, latitude, longitude, park_capacity
FROM tariffs
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
