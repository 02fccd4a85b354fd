SELECT carpark_no, observed_at, lots_available, latitude, longitude, row_ord
FROM $car_counts
QUALIFY row_number() OVER (
    PARTITION BY carpark_no ORDER BY observed_at DESC, ingested_at DESC, row_ord DESC) = 1
