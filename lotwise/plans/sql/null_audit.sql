WITH counted AS (
    SELECT 'availability' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM availability
    UNION ALL BY NAME
    SELECT 'tariffs' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM tariffs
    UNION ALL BY NAME
    SELECT 'season_tariffs' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM season_tariffs
    UNION ALL BY NAME
    SELECT 'rainfall' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM rainfall
    UNION ALL BY NAME
    SELECT 'attractions' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM attractions
    UNION ALL BY NAME
    SELECT 'incidents' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM incidents
    UNION ALL BY NAME
    SELECT 'holidays' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM holidays
)
SELECT table_name, column_name, n_rows, n_rows - n_filled AS n_null,
       n_null / nullif(n_rows, 0) AS null_share
FROM (
    UNPIVOT counted ON COLUMNS(* EXCLUDE (table_name, n_rows)) INTO NAME column_name VALUE n_filled
)
