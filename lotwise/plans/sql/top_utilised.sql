SELECT row_number() OVER (ORDER BY utilisation_percent DESC NULLS LAST, carpark_no)::INT AS place, *
FROM $utilisation_percent
QUALIFY place <= 10
