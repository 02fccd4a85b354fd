WITH polled AS (
    SELECT carpark_no, start_time, end_time, ingested_at, weekday_hourly, satday_hourly
    FROM tariffs JOIN $hourly_rates USING (row_ord, carpark_no)
    WHERE veh_cat = 'Car' AND start_time || end_time IS NOT NULL
    QUALIFY row_ord = max(row_ord) OVER (PARTITION BY carpark_no, start_time, end_time, ingested_at)
), prices AS (
    SELECT *, lag(price) OVER (PARTITION BY carpark_no, start_time, end_time, kind
                               ORDER BY ingested_at) AS earlier
    FROM polled UNPIVOT (price FOR kind IN (weekday_hourly, satday_hourly))
), moves AS (
    SELECT carpark_no, ingested_at AS changed_at, count(*) AS n_moves,
           avg(earlier) AS old_price, avg(price) AS new_price
    FROM prices WHERE abs(price - earlier) > 1e-9 GROUP BY ALL
), effects AS (
    SELECT moves.*,
           count(*) FILTER (observed_at < changed_at) AS n_before,
           count(*) FILTER (observed_at >= changed_at) AS n_after,
           avg(utilisation_rate) FILTER (observed_at < changed_at) AS mean_before,
           avg(utilisation_rate) FILTER (observed_at >= changed_at) AS mean_after
    FROM moves LEFT JOIN $utilisation_label AS seen
      ON seen.carpark_no = moves.carpark_no
     AND observed_at >= changed_at - INTERVAL 14 DAY AND observed_at < changed_at + INTERVAL 14 DAY
    GROUP BY ALL
)
SELECT *, if(abs(mean_after - mean_before) <= 1e-9, 0, mean_after - mean_before)
              AS utilisation_change
FROM effects
