WITH sites AS $first_position
SELECT a.carpark_no, b.carpark_no AS other_no,
       2 * 6371008.8 * asin(sqrt(
           pow(sin(radians(b.latitude - a.latitude) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude))
           * pow(sin(radians(b.longitude - a.longitude) / 2), 2))) AS distance_m
FROM sites a JOIN sites b ON a.carpark_no <> b.carpark_no
