SELECT a.carpark_no, max(lots_available) AS available_lots, max(carpark_name) AS carpark_name,
       max(park_capacity) AS capacity, max(a.latitude) AS latitude, max(a.longitude) AS longitude
FROM availability a LEFT JOIN tariffs t ON a.carpark_no = t.carpark_no
GROUP BY ALL
