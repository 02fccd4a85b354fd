SELECT row_ord, carpark_no, lots_available, observed_at, latitude, longitude, region
FROM $regional_observations
ORDER BY observed_at NULLS FIRST, ingested_at, row_ord
