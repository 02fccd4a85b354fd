WITH grid AS (
    SELECT unnest(range(200))::INT AS grid_index, count(weekday_rate) AS n,
           stddev_samp(weekday_rate) * pow(count(weekday_rate), -0.2) AS h,
           min(weekday_rate) AS lo, max(weekday_rate) AS hi
    FROM tariffs
    HAVING lo < hi
), curve AS (
    SELECT *,
           (SELECT avg(exp(-pow((rate - weekday_rate) / h, 2) / 2) / (h * sqrt(2 * pi())))
            FROM tariffs) AS estimate
    FROM (SELECT *, lo + (hi - lo) * grid_index / 199 AS rate FROM grid)
)
SELECT grid_index, rate, if(estimate < 1e-12, 0, estimate) AS density,
       density * n * (hi - lo) / 30 AS scaled_count
FROM curve
