SELECT *, (SELECT count(*) FROM incidents WHERE incident_time::DATE = obs_date) AS n_incidents,
       EXISTS (FROM holidays WHERE holiday_date = obs_date) AS is_holiday
FROM (
    SELECT observed_at::DATE AS obs_date, count(*) AS n_rows, count(DISTINCT carpark_no) AS n_sites,
           avg(lots_available) AS mean_lots
    FROM availability
    WHERE lot_type = 'C' AND observed_at IS NOT NULL
    GROUP BY ALL
)
