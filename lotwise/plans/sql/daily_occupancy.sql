WITH snapshots AS (
    SELECT carpark_no, observed_at, total_lots, avg(utilisation_rate) AS level
    FROM $utilisation_label GROUP BY ALL
), held AS (
    SELECT *, least(observed_at + INTERVAL 24 HOUR,
                    lead(observed_at) OVER (PARTITION BY carpark_no ORDER BY observed_at)) AS ends
    FROM snapshots
), parts AS (
    SELECT *, (epoch_us(least(ends, obs_date + INTERVAL 1 DAY))
               - epoch_us(greatest(observed_at, obs_date::TIMESTAMP))) / 3.6e9 AS held_hours
    FROM held, unnest([observed_at::DATE, observed_at::DATE + 1]) AS dates(obs_date)
)
SELECT carpark_no, obs_date, sum(held_hours) AS covered_hours,
       sum(level * held_hours) / sum(held_hours) AS mean_utilisation,
       max(level) AS peak_utilisation, sum(level * held_hours * total_lots) AS lot_hours
FROM parts WHERE held_hours > 0 GROUP BY ALL
