WITH sided AS (
  SELECT *, fetched_at >= TIMESTAMPTZ '2026-03-02 00:00:00+00' AS is_new FROM event_pages
),
landed AS (
  SELECT * FROM sided
  QUALIFY row_number() OVER (PARTITION BY is_new, crawl_id, metro_tag, page ORDER BY fetched_at DESC, page_id DESC) = 1
),
occ AS (
  SELECT is_new, page_id, unnest(generate_series(0, len(resultsPage.results.event) - 1)) AS pos,
         unnest(resultsPage.results.event) AS e
  FROM landed
),
occ_flat AS (
  SELECT is_new, page_id, CAST(pos AS INTEGER) AS pos, e, e.id AS event_id,
         CAST(e.venue.metroArea.id AS VARCHAR) AS metro_id, CAST(e.venue.id AS VARCHAR) AS venue_id
  FROM occ WHERE e.venue.metroArea.id IS NOT NULL AND e.venue.id IS NOT NULL
),
perf AS (
  SELECT is_new, metro_id, venue_id, unnest(e.performance) AS p FROM occ_flat
),
artist_long AS (
  SELECT t.id AS artist_id, g.genre_idx, sum(t.frequency * t.weight) AS value
  FROM artist_terms t JOIN genres g ON t.name = g.genre
  WHERE t.frequency IS NOT NULL AND t.weight IS NOT NULL
  GROUP BY ALL
),
venue_long AS (
  SELECT p.is_new, p.metro_id, p.venue_id, a.genre_idx,
         sum(CASE WHEN p.p.billing = 'headline' THEN 2 ELSE 1 END * a.value) AS value
  FROM perf p JOIN artist_long a ON CAST(p.p.artist.id AS VARCHAR) = a.artist_id
  GROUP BY ALL
),
venue_table AS (
  SELECT is_new, metro_id, venue_id,
         arg_min(struct_pack(venue_name := e.venue.displayName, url := e.venue.uri, lat := e.venue.lat,
                             lon := e.venue.lng, metro_name := e.venue.metroArea.displayName),
                 struct_pack(n := event_id IS NULL, ev := event_id, pg := page_id, ps := pos)) AS a
  FROM occ_flat GROUP BY ALL
),
sides AS (
  SELECT t.is_new, t.metro_id, t.venue_id, t.a.venue_name AS venue_name, t.a.url AS url, t.a.lat AS lat,
         t.a.lon AS lon, t.a.metro_name AS metro_name,
         map_from_entries(list_filter(list(struct_pack(k := l.genre_idx, v := l.value) ORDER BY l.genre_idx),
                                      lambda x: x.k IS NOT NULL)) AS feature
  FROM venue_table t
  LEFT JOIN venue_long l ON t.is_new = l.is_new AND t.metro_id = l.metro_id AND t.venue_id = l.venue_id
  GROUP BY ALL
)
SELECT metro_id, venue_id, venue_name, url, lat, lon, metro_name, feature, 'new' AS source FROM sides WHERE is_new
UNION ALL
SELECT o.metro_id, o.venue_id, o.venue_name, o.url, o.lat, o.lon, o.metro_name, o.feature, 'old' AS source
FROM sides o WHERE NOT o.is_new
  AND NOT EXISTS (SELECT 1 FROM sides n WHERE n.is_new AND n.metro_id = o.metro_id AND n.venue_id = o.venue_id)
