SELECT incident_type, count(*) AS n_rows, 1e2 * count(*) / sum(count(*)) OVER () AS share_percent
FROM $latest_incidents
WHERE incident_type IS NOT NULL
GROUP BY incident_type
