WITH {landed}, {model}
SELECT f.metro_id, f.venue_id, f.venue_name, f.url, f.lat, f.lon, f.feature
FROM venue_feature f WHERE f.metro_id IN (SELECT metro_id FROM rec_requests WHERE metro_id IS NOT NULL)
