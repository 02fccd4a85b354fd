SELECT row_ord, observed_at, hour(observed_at)::INT AS hour_of_day,
       (isodow(observed_at) - 1)::INT AS day_of_week, isodow(observed_at) >= 6 AS is_weekend,
       EXISTS (FROM holidays WHERE holiday_date = observed_at::DATE) AS is_holiday
FROM availability
WHERE observed_at IS NOT NULL
