WITH {landed}
SELECT metro_id, venue_id,
       CAST(count(DISTINCT struct_pack(n := e.venue.displayName, u := e.venue.uri, a := e.venue.lat,
                                       o := e.venue.lng, m := e.venue.metroArea.displayName)) AS INTEGER) AS n_variants,
       count(*) AS n_events
FROM occ_flat WHERE metro_id IS NOT NULL AND venue_id IS NOT NULL
GROUP BY ALL HAVING n_variants > 1
