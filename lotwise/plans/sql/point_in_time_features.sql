WITH seen AS $usable_observations,
context(kind, latitude, longitude, time, hours, polled_at, amount) AS (
    SELECT 'incident', latitude, longitude, incident_time, 3, ingested_at, NULL FROM incidents
    UNION ALL
    SELECT 'attraction', latitude, longitude, seen_at, 8, ingested_at, NULL FROM attractions
    UNION ALL
    SELECT 'rain', latitude, longitude, read_at, 1, ingested_at, rainfall_amount FROM rainfall
), found AS (
    SELECT row_ord, bool_or(kind = 'incident') AS incident,
           bool_or(kind = 'attraction') AS attraction, avg(amount) AS amount
    FROM seen
    JOIN $near_positions USING (latitude, longitude)
    JOIN context c ON c.latitude = near_latitude AND c.longitude = near_longitude
    WHERE polled_at <= observed_at AND time BETWEEN observed_at - to_hours(hours) AND observed_at
    GROUP BY ALL
), newest_bands AS (
    SELECT * FROM $matching_bands
    WHERE polled_at <= observed_at
    QUALIFY polled_at = max(polled_at) OVER (PARTITION BY row_ord)
), prices AS (
    SELECT row_ord, first(price ORDER BY band_ord) AS parking_rate
    FROM newest_bands
    WHERE price IS NOT NULL
    GROUP BY ALL
)
SELECT row_ord, carpark_no, observed_at, coalesce(incident, false) AS is_traffic,
       coalesce(attraction, false) AS has_nearby_event, coalesce(amount, 0) AS rainfall,
       parking_rate
FROM seen LEFT JOIN found USING (row_ord) LEFT JOIN prices USING (row_ord)
