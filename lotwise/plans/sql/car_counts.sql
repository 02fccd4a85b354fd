SELECT * FROM availability
WHERE lot_type = 'C' AND carpark_no IS NOT NULL AND observed_at IS NOT NULL
  AND lots_available IS NOT NULL
