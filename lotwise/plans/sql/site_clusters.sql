WITH RECURSIVE sites AS $first_listings, links AS (
    SELECT * FROM $site_distances WHERE distance_m <= 250
), reachable(site, member) AS (
    SELECT carpark_no, carpark_no FROM sites
    UNION
    SELECT site, other_no FROM reachable JOIN links ON member = carpark_no
)
SELECT site AS carpark_no, min(member) AS cluster_id, count(*) AS n_sites,
       sum(coalesce(park_capacity, 0))::BIGINT AS cluster_capacity
FROM reachable JOIN sites ON member = sites.carpark_no
GROUP BY site
