SELECT * FROM availability
WHERE lot_type = 'C' AND latitude IS NOT NULL AND longitude IS NOT NULL
  AND observed_at IS NOT NULL AND lots_available IS NOT NULL
