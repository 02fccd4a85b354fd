SELECT row_number() OVER (ORDER BY incident_time DESC NULLS LAST, ingested_at, row_ord)::INT
           AS place,
       row_ord, incident_type, latitude, longitude, incident_description, incident_time
FROM incidents
QUALIFY place <= 50
