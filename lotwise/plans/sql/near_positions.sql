-- Every position of a site paired with every position of a gauge or event within 2 km.
-- The distance uses the ellipsoid's two radii of curvature at the middle latitude.
WITH ours AS (
    SELECT latitude, longitude FROM availability UNION SELECT latitude, longitude FROM tariffs
), theirs(near_latitude, near_longitude) AS (
    SELECT latitude, longitude FROM rainfall
    UNION SELECT latitude, longitude FROM incidents
    UNION SELECT latitude, longitude FROM attractions
), pairs AS (
    SELECT *, radians(latitude + near_latitude) / 2 AS middle,
           sqrt(1 - 6.69437999014e-3 * pow(sin(middle), 2)) AS w,
           radians(near_latitude - latitude) * (1 - 6.69437999014e-3) / pow(w, 3) AS north,
           radians((near_longitude - longitude + 540) % 360 - 180) * cos(middle) / w AS east
    FROM ours JOIN theirs ON near_latitude BETWEEN latitude - 0.02 AND latitude + 0.02
    WHERE abs(latitude) <= 90 AND abs(near_latitude) <= 90
)
SELECT latitude, longitude, near_latitude, near_longitude,
       6378.137 * sqrt(north * north + east * east) AS distance_km
FROM pairs
WHERE distance_km <= 2
