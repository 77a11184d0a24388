WITH {landed}, {model}
SELECT f.metro_id, f.venue_id, f.feature, c.cluster
FROM venue_feature f JOIN venue_cluster c ON f.metro_id = c.metro_id AND f.venue_id = c.venue_id
