WITH {landed}, {model}
SELECT c.metro_id, c.cluster, count(*) AS n_venues, sum(f.n_events) AS n_events
FROM venue_cluster c JOIN venue_feature f ON f.metro_id = c.metro_id AND f.venue_id = c.venue_id
GROUP BY ALL
