WITH prices AS (
    SELECT row_ord, first(price ORDER BY polled_at, band_ord) AS parking_rate
    FROM $matching_bands
    WHERE price IS NOT NULL
    GROUP BY ALL
)
SELECT row_ord, carpark_no, observed_at, parking_rate
FROM availability LEFT JOIN prices USING (row_ord)
