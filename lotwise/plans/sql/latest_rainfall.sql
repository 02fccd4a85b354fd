WITH newest AS (
    SELECT *, row_number() OVER (ORDER BY read_at DESC NULLS LAST, ingested_at, row_ord) AS age
    FROM rainfall
    QUALIFY age <= 30
)
SELECT row_number() OVER (ORDER BY rainfall_amount DESC NULLS LAST, age)::INT AS place,
       row_ord, station_name, latitude, longitude, rainfall_amount, read_at
FROM newest
