WITH seen AS (
    SELECT * FROM $usable_observations WHERE carpark_no IS NOT NULL
), offers AS (
    SELECT a.row_ord, b.carpark_no AS free_carpark_no, b.lots_available AS free_lots,
           2 * 6371008.8 * asin(sqrt(
               pow(sin(radians(b.latitude - a.latitude) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
               * pow(sin(radians(b.longitude - a.longitude) / 2), 2))) AS distance_m
    FROM seen a JOIN seen b ON a.observed_at = b.observed_at AND a.carpark_no <> b.carpark_no
    WHERE a.lots_available <= 0 AND b.lots_available > 0 AND distance_m <= 2000
    QUALIFY row_number() OVER (
        PARTITION BY a.row_ord ORDER BY distance_m, free_carpark_no, free_lots DESC) = 1
)
SELECT row_ord, carpark_no, observed_at, free_carpark_no, free_lots, distance_m
FROM seen LEFT JOIN offers USING (row_ord)
WHERE lots_available <= 0
