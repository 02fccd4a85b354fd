SELECT row_ord, carpark_no, weekday_rate, park_capacity::DOUBLE AS park_capacity, veh_cat
FROM tariffs
