SELECT row_ord, carpark_no, lots_available, latitude, longitude, observed_at, ingested_at,
       CASE WHEN latitude BETWEEN 1.28 AND 1.32 AND longitude BETWEEN 103.83 AND 103.86
                THEN 'Central'
            WHEN latitude > 1.356 AND longitude > 103.825 THEN 'North'
            WHEN latitude < 1.27 AND longitude > 103.825 THEN 'South'
            WHEN longitude > 103.9 THEN 'East'
            ELSE 'West' END AS region
FROM availability
