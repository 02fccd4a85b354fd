WITH bars(chart, label, value) AS (
    SELECT 'top_available', carpark_name, available_lots::DOUBLE FROM $top_available
    UNION ALL SELECT 'top_utilised', carpark_name, utilisation_percent FROM $top_utilised
    UNION ALL SELECT 'latest_rainfall', station_name, rainfall_amount FROM $latest_rainfall
)
SELECT chart, label, count(*) AS n_rows, avg(value) AS bar_height
FROM bars
WHERE label IS NOT NULL
GROUP BY ALL
