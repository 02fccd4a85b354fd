SELECT observed_at, region, avg(lots_available) AS mean_lots
FROM $regional_observations
WHERE observed_at IS NOT NULL
GROUP BY ALL
