WITH winners AS (
  SELECT page_id FROM event_pages
  QUALIFY row_number() OVER (PARTITION BY crawl_id, metro_tag, page ORDER BY fetched_at DESC, page_id DESC) = 1
),
ev AS (SELECT page_id, unnest(resultsPage.results.event) AS e FROM event_pages),
per_event AS (
  SELECT page_id,
         count(*) AS n_events,
         count(*) FILTER (WHERE e IS NULL OR e.venue IS NULL OR e.venue.id IS NULL) AS n_no_venue,
         count(*) FILTER (WHERE e.venue.id IS NOT NULL AND (e.venue.metroArea IS NULL OR e.venue.metroArea.id IS NULL)) AS n_no_metro,
         count(*) FILTER (WHERE coalesce(len(e.performance), 0) = 0) AS n_empty_lineup,
         sum(coalesce(len(list_filter(e.performance, lambda x: x IS NULL OR x.artist IS NULL OR x.artist.id IS NULL)), 0)) AS n_null_artist
  FROM ev GROUP BY page_id
)
SELECT p.page_id, w.page_id IS NOT NULL AS landed, p.resultsPage.results.event IS NULL AS no_event_list,
       CAST(coalesce(q.n_events, 0) AS INTEGER) AS n_events, CAST(coalesce(q.n_no_venue, 0) AS INTEGER) AS n_no_venue,
       CAST(coalesce(q.n_no_metro, 0) AS INTEGER) AS n_no_metro,
       CAST(coalesce(q.n_empty_lineup, 0) AS INTEGER) AS n_empty_lineup,
       CAST(coalesce(q.n_null_artist, 0) AS INTEGER) AS n_null_artist
FROM event_pages p LEFT JOIN winners w ON p.page_id = w.page_id LEFT JOIN per_event q ON p.page_id = q.page_id
