SELECT attraction_type, count(*) AS n_rows
FROM $attraction_sample
WHERE attraction_type IS NOT NULL
GROUP BY ALL
