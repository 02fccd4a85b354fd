WITH snapshots AS (
    SELECT carpark_no, observed_at, max(lots_available) <= 0 AS is_full
    FROM $car_counts
    GROUP BY ALL
), followed AS (
    SELECT *, min(if(is_full, NULL, observed_at))
                  OVER (PARTITION BY carpark_no ORDER BY observed_at DESC) AS freed_at
    FROM snapshots
)
SELECT carpark_no, min(observed_at) AS first_full_at, max(observed_at) AS last_full_at,
       count(*) AS n_snapshots, freed_at
FROM followed
WHERE is_full
GROUP BY ALL
