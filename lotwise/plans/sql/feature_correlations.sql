WITH population AS (
    SELECT [is_traffic::INT, total_lots, parking_rate, utilisation_rate]::DOUBLE[] AS numbers
    FROM $feature_matrix
    UNION ALL SELECT [NULL, NULL, NULL, NULL]
), pairs AS (
    SELECT var_x, x, unnest(names) AS var_y, unnest(numbers) AS y
    FROM (
        SELECT *, ['is_traffic', 'total_lots', 'parking_rate', 'utilisation_rate'] AS names,
               unnest(names) AS var_x, unnest(numbers) AS x
        FROM population
    )
)
SELECT var_x, var_y, count(x + y) AS n_rows, nullif(corr(x, y), 'NaN'::DOUBLE) AS correlation
FROM pairs
GROUP BY ALL
