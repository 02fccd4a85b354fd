SELECT *, least(1, greatest(0, 1 - lots_available / total_lots)) AS utilisation_rate
FROM $join_capacity
WHERE total_lots > 0
