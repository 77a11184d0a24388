WITH {landed}, {model}
SELECT request_id, artist_id, metro_id, rank, venue_id, venue_name, url, lat, lon FROM recs
