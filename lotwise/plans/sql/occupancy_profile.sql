SELECT carpark_no, isodow(observed_at) >= 6 AS is_weekend, hour(observed_at)::INT AS hour_of_day,
       count(*) AS n_rows, avg(utilisation_rate) AS mean_utilisation,
       max(utilisation_rate) AS max_utilisation, avg((lots_available <= 0)::INT) AS full_share
FROM $utilisation_label
GROUP BY ALL
