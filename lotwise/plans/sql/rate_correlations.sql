WITH population AS (
    SELECT [weekday_rate, monthly_rate, park_capacity, lots_available]::DOUBLE[] AS numbers
    FROM tariffs JOIN season_tariffs USING (carpark_no) JOIN availability USING (carpark_no)
    UNION ALL SELECT [NULL, NULL, NULL, NULL]
), pairs AS (
    SELECT var_x, x, unnest(names) AS var_y, unnest(numbers) AS y
    FROM (
        SELECT *, ['weekday_rate', 'monthly_rate', 'park_capacity', 'lots_available'] AS names,
               unnest(names) AS var_x, unnest(numbers) AS x
        FROM population
    )
)
SELECT var_x, var_y, count(x + y) AS n_rows, nullif(corr(x, y), 'NaN'::DOUBLE) AS correlation
FROM pairs
GROUP BY ALL
