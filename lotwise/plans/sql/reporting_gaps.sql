WITH reports AS (
    SELECT DISTINCT carpark_no, observed_at, dense_rank() OVER (ORDER BY observed_at) AS poll
    FROM availability
    WHERE observed_at IS NOT NULL
)
SELECT carpark_no, observed_at AS last_report_at, lead(observed_at) OVER site AS next_report_at,
       lead(poll) OVER site - poll - 1 AS missed_polls
FROM reports
WHERE carpark_no IS NOT NULL
WINDOW site AS (PARTITION BY carpark_no ORDER BY observed_at)
QUALIFY missed_polls > 0
