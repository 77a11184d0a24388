WITH {landed}, {model}
SELECT metro_id, venue_id, venue_name, url, lat, lon, metro_name, n_events, feature FROM venue_feature
