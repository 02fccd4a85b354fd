SELECT row_ord, label.carpark_no, label.observed_at, hour_of_day, day_of_week, is_weekend,
       is_holiday, rainfall, is_traffic, has_nearby_event, total_lots, parking_rate,
       utilisation_rate
FROM $utilisation_label AS label
JOIN $calendar_features USING (row_ord)
JOIN $mean_nearby_rainfall USING (row_ord)
JOIN $flag_nearby_incident USING (row_ord)
JOIN $flag_nearby_attraction USING (row_ord)
JOIN $impute_rate USING (row_ord)
WHERE parking_rate IS NOT NULL
