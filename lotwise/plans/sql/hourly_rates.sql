WITH parsed AS (
    SELECT *,
           [if(regexp_full_match(t, '(?i)(0?[1-9]|1[0-2])[.:][0-5]?\d +[AP]M'),
               epoch(try_strptime(upper(replace(t, '.', ':')), '%I:%M %p')::TIME)::INT, NULL)
            FOR t IN [start_time, end_time]] AS limits,
           [try_cast(regexp_extract(u, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)(\s|\z)', 1)
                     AS DOUBLE)
            FOR u IN [weekday_min, satday_min]] AS units
    FROM tariffs
)
SELECT row_ord, carpark_no, limits[1] AS start_second, limits[2] AS end_second,
       units[1] AS weekday_minutes, units[2] AS satday_minutes,
       weekday_rate * 60 / nullif(units[1], 0) AS weekday_hourly,
       satday_rate * 60 / nullif(units[2], 0) AS satday_hourly
FROM parsed
