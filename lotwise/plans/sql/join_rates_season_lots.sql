SELECT carpark_no, t.carpark_name, weekday_rate, park_capacity, monthly_rate, lots_available,
       count(*) AS n_rows
FROM tariffs t JOIN season_tariffs USING (carpark_no) JOIN availability USING (carpark_no)
GROUP BY ALL
