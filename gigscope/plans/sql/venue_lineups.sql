WITH {landed},
venues AS (
  SELECT metro_id, venue_id, count(*) AS n_events,
         count(*) FILTER (WHERE coalesce(len(e.performance), 0) = 0) AS n_empty
  FROM occ_flat WHERE metro_id IS NOT NULL AND venue_id IS NOT NULL GROUP BY ALL
),
items AS (SELECT metro_id, venue_id, artist_id, billing FROM perf_flat)
SELECT v.metro_id, v.venue_id, v.n_events, v.n_empty,
       coalesce((SELECT list(struct_pack(artist_id := i.artist_id, billing := i.billing)
                             ORDER BY i.artist_id NULLS FIRST, i.billing NULLS FIRST)
                 FROM items i WHERE i.metro_id = v.metro_id AND i.venue_id = v.venue_id), []) AS performances
FROM venues v
