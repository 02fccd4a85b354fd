SELECT observed_at, count(*) AS n_rows FROM availability WHERE observed_at IS NOT NULL GROUP BY ALL
