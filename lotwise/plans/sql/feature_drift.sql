WITH numbers AS (
    SELECT observed_at,
           COLUMNS(* EXCLUDE (row_ord, carpark_no, observed_at, utilisation_rate))::DOUBLE
    FROM $feature_matrix
), cells AS (
    UNPIVOT numbers ON COLUMNS(* EXCLUDE (observed_at)) INTO NAME feature VALUE v
), base AS (
    SELECT feature, avg(v) AS centre, if(min(v) = max(v), 1, stddev_pop(v)) AS scale
    FROM cells
    WHERE observed_at >= '2025-01-01' AND observed_at < '2025-04-22'
    GROUP BY ALL
)
SELECT date_trunc('week', observed_at)::DATE AS week_start, feature, count(*) AS n_rows,
       avg(v) AS week_mean, avg((v - centre) / scale) AS shift
FROM cells LEFT JOIN base USING (feature)
GROUP BY ALL
