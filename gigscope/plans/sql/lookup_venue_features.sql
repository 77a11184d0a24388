WITH {landed}, {model}
SELECT f.metro_id, f.venue_id, f.feature FROM venue_feature f
WHERE EXISTS (SELECT 1 FROM recs r WHERE r.metro_id = f.metro_id AND r.venue_id = f.venue_id)
