WITH sites AS (
    SELECT carpark_no, max(carpark_name) AS carpark_name, max(lots_available) AS available_lots,
           max(park_capacity) AS capacity, max(a.latitude) AS latitude,
           max(a.longitude) AS longitude
    FROM availability a JOIN tariffs USING (carpark_no)
    WHERE park_capacity > 0
    GROUP BY ALL
)
SELECT *,
       sign(capacity - available_lots)
           * ((abs(capacity - available_lots)::HUGEINT * 100000 // capacity + 5) // 10) / 1e2
           AS utilisation_percent
FROM sites
