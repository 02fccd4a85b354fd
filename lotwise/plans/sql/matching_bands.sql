-- Every observation with every located car band of its site, and the band's price if it holds.
SELECT a.row_ord, a.observed_at, t.ingested_at AS polled_at, t.row_ord AS band_ord,
       epoch(a.observed_at::TIME) AS clock,
       CASE WHEN start_second <= end_second THEN clock >= start_second AND clock < end_second
            WHEN start_second > end_second THEN clock >= start_second OR clock < end_second
            END AS holds,
       if(holds, if(isodow(a.observed_at) <= 5, weekday_hourly, satday_hourly), NULL) AS price
FROM availability a
JOIN tariffs t USING (carpark_no)
JOIN $hourly_rates AS h ON h.row_ord = t.row_ord
WHERE veh_cat = 'Car' AND t.latitude IS NOT NULL AND t.longitude IS NOT NULL
