WITH {landed}, {model},
a_unit AS (
  SELECT a.artist_id, a.genre_idx, a.value / sqrt(n.xx) AS value
  FROM artist_long a JOIN a_norm n USING (artist_id) WHERE n.xx > 0
),
a_unorm AS (
  SELECT x.artist_id, coalesce(sum(u.value * u.value), 0) AS xx
  FROM artists x LEFT JOIN a_unit u USING (artist_id) GROUP BY x.artist_id
),
c_unit AS (SELECT cv.c, cv.genre_idx, cv.value / sqrt(cn.nn) AS value FROM cv JOIN cn USING (c) WHERE cn.nn > 0),
cn_unit AS (SELECT cn.c, coalesce(sum(u.value * u.value), 0) AS nn FROM cn LEFT JOIN c_unit u USING (c) GROUP BY cn.c),
au_dot AS (SELECT u.artist_id, cu.c, sum(u.value * cu.value) AS d FROM a_unit u JOIN c_unit cu USING (genre_idx) GROUP BY ALL),
au_cluster AS (
  SELECT n.artist_id,
         CAST(arg_min(k.c, struct_pack(d := greatest(n.xx + k.nn - 2 * coalesce(d.d, 0), 0), c := k.c)) AS INTEGER) AS cluster
  FROM a_unorm n CROSS JOIN cn_unit k LEFT JOIN au_dot d ON d.artist_id = n.artist_id AND d.c = k.c
  GROUP BY n.artist_id
),
v_unit AS (
  SELECT l.metro_id, l.venue_id, l.genre_idx, l.value / sqrt(n.xx) AS value
  FROM venue_long l JOIN v_norm n ON l.metro_id = n.metro_id AND l.venue_id = n.venue_id WHERE n.xx > 0
),
v_unorm AS (
  SELECT t.metro_id, t.venue_id, coalesce(sum(u.value * u.value), 0) AS xx
  FROM venue_table t LEFT JOIN v_unit u ON t.metro_id = u.metro_id AND t.venue_id = u.venue_id GROUP BY ALL
),
vu_dot AS (
  SELECT u.metro_id, u.venue_id, cu.c, sum(u.value * cu.value) AS d
  FROM v_unit u JOIN c_unit cu USING (genre_idx) GROUP BY ALL
),
vu_cluster AS (
  SELECT n.metro_id, n.venue_id,
         CAST(arg_min(k.c, struct_pack(d := greatest(n.xx + k.nn - 2 * coalesce(d.d, 0), 0), c := k.c)) AS INTEGER) AS cluster
  FROM v_unorm n CROSS JOIN cn_unit k
  LEFT JOIN vu_dot d ON d.metro_id = n.metro_id AND d.venue_id = n.venue_id AND d.c = k.c
  GROUP BY ALL
),
norm_recs AS (
  SELECT r.request_id, r.artist_id, r.metro_id, v.venue_id, f.venue_name, f.url, f.lat, f.lon,
         CAST(row_number() OVER (PARTITION BY r.request_id ORDER BY v.venue_id) AS INTEGER) AS rank
  FROM rec_requests r JOIN au_cluster a ON r.artist_id = a.artist_id
  JOIN vu_cluster v ON v.metro_id = r.metro_id AND v.cluster = a.cluster
  JOIN venue_feature f ON f.metro_id = v.metro_id AND f.venue_id = v.venue_id
  QUALIFY rank <= 5
)
SELECT request_id, artist_id, metro_id, rank, venue_id, venue_name, url, lat, lon FROM norm_recs
