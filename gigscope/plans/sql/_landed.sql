landed AS (
  SELECT * FROM event_pages
  QUALIFY row_number() OVER (PARTITION BY crawl_id, metro_tag, page ORDER BY fetched_at DESC, page_id DESC) = 1
),
occ AS (
  SELECT page_id, crawl_id,
         unnest(generate_series(0, len(resultsPage.results.event) - 1)) AS pos,
         unnest(resultsPage.results.event) AS e
  FROM landed
),
occ_flat AS (
  SELECT page_id, crawl_id, CAST(pos AS INTEGER) AS pos, e, e.id AS event_id,
         CAST(e.venue.metroArea.id AS VARCHAR) AS metro_id, CAST(e.venue.id AS VARCHAR) AS venue_id
  FROM occ
),
perf AS (
  SELECT page_id, crawl_id, pos AS event_pos, event_id, metro_id, venue_id,
         unnest(generate_series(0, len(e.performance) - 1)) AS ppos,
         unnest(e.performance) AS p
  FROM occ_flat WHERE metro_id IS NOT NULL AND venue_id IS NOT NULL
),
perf_flat AS (
  SELECT page_id, crawl_id, event_pos, event_id, metro_id, venue_id, CAST(ppos AS INTEGER) AS pos,
         CAST(p.artist.id AS VARCHAR) AS artist_id, p.billing AS billing,
         CASE WHEN p.billing = 'headline' THEN 2 ELSE 1 END AS bill_weight
  FROM perf
),
artist_long AS (
  SELECT t.id AS artist_id, g.genre_idx, sum(t.frequency * t.weight) AS value
  FROM artist_terms t JOIN genres g ON t.name = g.genre
  WHERE t.frequency IS NOT NULL AND t.weight IS NOT NULL
  GROUP BY ALL
)
