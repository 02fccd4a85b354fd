SELECT row_ord, carpark_no, observed_at, lots_available, total_lots
FROM $usable_observations JOIN $first_capacity USING (carpark_no)
WHERE total_lots IS NOT NULL
