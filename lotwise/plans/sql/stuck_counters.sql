WITH snapshots AS (
    SELECT carpark_no, observed_at, max(lots_available) AS lots_available
    FROM $car_counts
    GROUP BY ALL
), stretches AS (
    SELECT *, row_number() OVER (PARTITION BY carpark_no ORDER BY observed_at)
              - row_number() OVER (PARTITION BY carpark_no, lots_available ORDER BY observed_at)
              AS stretch
    FROM snapshots
)
SELECT carpark_no, lots_available, min(observed_at) AS first_at, max(observed_at) AS last_at,
       count(*) AS n_snapshots
FROM stretches
WHERE lots_available > 0
GROUP BY carpark_no, lots_available, stretch
HAVING n_snapshots >= 6
