WITH {landed}, {model}
SELECT r.request_id,
       CASE WHEN r.metro_id IS NULL THEN 'metro_missing'
            WHEN r.artist_id IS NULL OR r.artist_id NOT IN (SELECT artist_id FROM artist_table) THEN 'artist_unknown'
            WHEN r.metro_id NOT IN (SELECT metro_id FROM venue_feature) THEN 'metro_unknown'
            ELSE 'no_match' END AS reason
FROM rec_requests r WHERE r.request_id NOT IN (SELECT request_id FROM recs)
