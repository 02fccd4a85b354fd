WITH newest AS (
    SELECT * FROM tariffs
    WHERE veh_cat = 'Car' AND carpark_no IS NOT NULL
    QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY carpark_no)
), bands AS (
    SELECT DISTINCT newest.carpark_no, start_second, end_second,
           unnest(['weekday', 'weekend']) AS day_type,
           unnest([weekday_rate, satday_rate]) AS rate,
           unnest([weekday_minutes, satday_minutes]) AS minutes,
           unnest([weekday_hourly, satday_hourly]) AS hourly
    FROM newest JOIN $hourly_rates USING (row_ord)
), depths AS (
    SELECT carpark_no, day_type, clock,
           count(hourly) FILTER (
               clock >= start_second AND clock < end_second
               OR start_second > end_second AND (clock >= start_second OR clock < end_second)
           ) AS depth
    FROM (SELECT *, unnest(range(0, 86400, 60)) AS clock FROM bands)
    GROUP BY ALL
)
SELECT carpark_no, day_type, count_if(depth = 0)::INT AS unpriced_minutes,
       count_if(depth = 1)::INT AS single_minutes, count_if(depth > 1)::INT AS overlap_minutes
FROM depths
GROUP BY ALL
