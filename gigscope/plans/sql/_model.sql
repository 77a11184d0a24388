artists AS (SELECT DISTINCT id AS artist_id FROM artist_terms),
artist_table AS (
  SELECT x.artist_id,
         map_from_entries(list_filter(list(struct_pack(k := a.genre_idx, v := a.value) ORDER BY a.genre_idx), lambda x: x.k IS NOT NULL)) AS feature
  FROM artists x LEFT JOIN artist_long a USING (artist_id) GROUP BY x.artist_id
),
centre_ids AS (
  SELECT artist_id,
         CAST(row_number() OVER (ORDER BY length(ltrim(artist_id, '0')), ltrim(artist_id, '0'), artist_id) - 1 AS INTEGER) AS c
  FROM artists WHERE regexp_full_match(artist_id, '[0-9]+')
  QUALIFY row_number() OVER (ORDER BY length(ltrim(artist_id, '0')), ltrim(artist_id, '0'), artist_id) <= 28
),
cv AS (SELECT i.c, a.genre_idx, a.value FROM centre_ids i JOIN artist_long a USING (artist_id)),
cn AS (SELECT i.c, coalesce(sum(a.value * a.value), 0) AS nn FROM centre_ids i LEFT JOIN artist_long a USING (artist_id) GROUP BY i.c),
a_norm AS (SELECT x.artist_id, coalesce(sum(a.value * a.value), 0) AS xx FROM artists x LEFT JOIN artist_long a USING (artist_id) GROUP BY x.artist_id),
a_dot AS (SELECT a.artist_id, cv.c, sum(a.value * cv.value) AS d FROM artist_long a JOIN cv USING (genre_idx) GROUP BY ALL),
a_dist AS (
  SELECT n.artist_id, cn.c, greatest(n.xx + cn.nn - 2 * coalesce(d.d, 0), 0) AS d2
  FROM a_norm n CROSS JOIN cn LEFT JOIN a_dot d ON d.artist_id = n.artist_id AND d.c = cn.c
),
artist_cluster AS (
  SELECT artist_id, CAST(arg_min(c, struct_pack(d := d2, c := c)) AS INTEGER) AS cluster, min(d2) AS dist2
  FROM a_dist GROUP BY artist_id
),
venue_long AS (
  SELECT p.metro_id, p.venue_id, a.genre_idx, sum(p.bill_weight * a.value) AS value
  FROM perf_flat p JOIN artist_long a ON p.artist_id = a.artist_id GROUP BY ALL
),
venue_table AS (
  SELECT metro_id, venue_id,
         arg_min(struct_pack(venue_name := e.venue.displayName, url := e.venue.uri, lat := e.venue.lat,
                             lon := e.venue.lng, metro_name := e.venue.metroArea.displayName),
                 struct_pack(n := event_id IS NULL, ev := event_id, pg := page_id, ps := pos)) AS a,
         count(*) AS n_events
  FROM occ_flat WHERE metro_id IS NOT NULL AND venue_id IS NOT NULL GROUP BY ALL
),
venue_feature AS (
  SELECT t.metro_id, t.venue_id, t.a.venue_name AS venue_name, t.a.url AS url, t.a.lat AS lat, t.a.lon AS lon,
         t.a.metro_name AS metro_name, t.n_events,
         map_from_entries(list_filter(list(struct_pack(k := l.genre_idx, v := l.value) ORDER BY l.genre_idx), lambda x: x.k IS NOT NULL)) AS feature
  FROM venue_table t LEFT JOIN venue_long l ON t.metro_id = l.metro_id AND t.venue_id = l.venue_id
  GROUP BY ALL
),
v_norm AS (
  SELECT t.metro_id, t.venue_id, coalesce(sum(l.value * l.value), 0) AS xx
  FROM venue_table t LEFT JOIN venue_long l ON t.metro_id = l.metro_id AND t.venue_id = l.venue_id GROUP BY ALL
),
v_dot AS (SELECT l.metro_id, l.venue_id, cv.c, sum(l.value * cv.value) AS d FROM venue_long l JOIN cv USING (genre_idx) GROUP BY ALL),
v_dist AS (
  SELECT n.metro_id, n.venue_id, cn.c, greatest(n.xx + cn.nn - 2 * coalesce(d.d, 0), 0) AS d2
  FROM v_norm n CROSS JOIN cn
  LEFT JOIN v_dot d ON d.metro_id = n.metro_id AND d.venue_id = n.venue_id AND d.c = cn.c
),
venue_cluster AS (
  SELECT metro_id, venue_id, CAST(arg_min(c, struct_pack(d := d2, c := c)) AS INTEGER) AS cluster, min(d2) AS dist2
  FROM v_dist GROUP BY ALL
),
recs AS (
  SELECT r.request_id, r.artist_id, r.metro_id, v.venue_id, f.venue_name, f.url, f.lat, f.lon,
         CAST(row_number() OVER (PARTITION BY r.request_id ORDER BY v.venue_id) AS INTEGER) AS rank
  FROM rec_requests r JOIN artist_cluster a ON r.artist_id = a.artist_id
  JOIN venue_cluster v ON v.metro_id = r.metro_id AND v.cluster = a.cluster
  JOIN venue_feature f ON f.metro_id = v.metro_id AND f.venue_id = v.venue_id
  QUALIFY rank <= 5
)
