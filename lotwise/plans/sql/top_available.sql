SELECT row_number() OVER (ORDER BY available_lots DESC NULLS LAST, carpark_no NULLS LAST)::INT
           AS place,
       carpark_no, available_lots, carpark_name, latitude, longitude
FROM $site_maxima
QUALIFY place <= 10
