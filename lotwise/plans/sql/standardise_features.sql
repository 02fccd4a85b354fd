WITH numbers AS (
    SELECT row_ord, COLUMNS(* EXCLUDE (row_ord, carpark_no, observed_at))::DOUBLE
    FROM $feature_matrix
)
SELECT row_ord,
       coalesce((COLUMNS(* EXCLUDE (row_ord, utilisation_rate))
                 - avg(COLUMNS(* EXCLUDE (row_ord, utilisation_rate))) OVER ())
                / nullif(stddev_pop(COLUMNS(* EXCLUDE (row_ord, utilisation_rate))) OVER (), 0), 0),
       utilisation_rate
FROM numbers
