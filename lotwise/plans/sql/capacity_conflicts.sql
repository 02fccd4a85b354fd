SELECT carpark_no, total_lots, any_value(n_rows) AS n_rows, count(*) AS n_above,
       max(lots_available) AS most_lots, max(observed_at) AS last_above_at
FROM (SELECT *, count(*) OVER (PARTITION BY carpark_no) AS n_rows FROM $join_capacity)
WHERE lots_available > total_lots
GROUP BY ALL
