WITH cells AS (
    SELECT utilisation_rate, excess,
           unnest(['rain', 'incident', 'attraction', 'holiday', 'weekend']) AS factor,
           unnest([rainfall > 0, is_traffic, has_nearby_event, is_holiday, is_weekend])
               AS is_present
    FROM (
        SELECT *, utilisation_rate
                  - avg(utilisation_rate) OVER (PARTITION BY carpark_no, hour_of_day) AS excess
        FROM $feature_matrix
    )
)
SELECT factor, is_present, count(*) AS n_rows, avg(utilisation_rate) AS mean_utilisation,
       avg(excess) AS mean_excess
FROM cells
GROUP BY ALL
