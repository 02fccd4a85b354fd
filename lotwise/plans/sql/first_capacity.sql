SELECT carpark_no, park_capacity AS total_lots, latitude, longitude, ingested_at
FROM tariffs
WHERE veh_cat = 'Car' AND carpark_no IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY carpark_no ORDER BY ingested_at, row_ord) = 1
