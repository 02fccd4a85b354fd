SELECT date_trunc('hour', observed_at) AS hour_start, region, count(*) AS n_rows,
       avg(lots_available) AS mean_lots
FROM $regional_observations
WHERE observed_at IS NOT NULL
GROUP BY ALL
