WITH sample AS (
    SELECT nearest_m AS v FROM $attach_nearest WHERE nearest_m IS NOT NULL
), extent AS (
    SELECT min(v) - if(min(v) = max(v), 0.5, 0) AS lo, max(v) + if(min(v) = max(v), 0.5, 0) AS hi
    FROM sample
    HAVING count(*) > 0
)
SELECT bin::INT AS bin, lo + (hi - lo) * (bin - 1) / 30 AS low, lo + (hi - lo) * bin / 30 AS high,
       (SELECT count(*) FROM sample WHERE least(floor(30 * (v - lo) / (hi - lo)) + 1, 30) = bin)
           AS n_rows
FROM (SELECT *, unnest(range(1, 31)) AS bin FROM extent)
