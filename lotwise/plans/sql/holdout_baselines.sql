WITH labelled AS (
    SELECT *, if(observed_at >= '2025-01-01' AND observed_at < '2025-04-22', utilisation_rate, NULL)
                  AS trained
    FROM $utilisation_label
), means AS (
    SELECT utilisation_rate, avg(trained) OVER () AS overall,
           coalesce(avg(trained) OVER (PARTITION BY carpark_no), overall) AS site,
           coalesce(avg(trained) OVER (PARTITION BY carpark_no, hour(observed_at)), site) AS hourly
    FROM labelled
    QUALIFY observed_at >= '2025-04-22' AND observed_at < '2025-04-25'
), errors AS (
    SELECT utilisation_rate, unnest(['overall_mean', 'site_mean', 'site_hour_mean']) AS baseline,
           unnest([overall, site, hourly]) - utilisation_rate AS e
    FROM means
)
SELECT baseline, count(*) AS sample_count, avg(e) AS mean_error, avg(abs(e)) AS mean_absolute_error,
       avg(e * e) AS mean_squared_error,
       1 - avg(e * e) / nullif(var_pop(utilisation_rate), 0) AS r_squared
FROM errors
GROUP BY ALL
