SELECT first(row_ord ORDER BY ingested_at, row_ord) AS row_ord, incident_type, latitude, longitude,
       incident_time, incident_description, min(ingested_at) AS first_seen,
       max(ingested_at) AS last_seen, count(*) AS listings
FROM incidents
GROUP BY ALL
