SELECT row_ord, carpark_no, observed_at,
       coalesce(own.parking_rate, avg(own.parking_rate) OVER ()) AS parking_rate,
       own.parking_rate IS NULL AS imputed
FROM $join_tariff AS own
WHERE row_ord IN (SELECT row_ord FROM $join_capacity)
