SELECT region, count(*) AS n_rows, 1e2 * count(*) / sum(count(*)) OVER () AS share_percent
FROM $regional_observations
GROUP BY region
