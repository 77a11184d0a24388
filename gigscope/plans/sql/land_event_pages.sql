WITH ranked AS (
  SELECT *, count(*) OVER (PARTITION BY crawl_id, metro_tag, page) AS n_fetches,
         row_number() OVER (PARTITION BY crawl_id, metro_tag, page ORDER BY fetched_at DESC, page_id DESC) AS rn
  FROM event_pages
)
SELECT crawl_id, metro_tag, page, array_to_string(string_split(metro_tag, ':')[1:2], '') AS metro_key,
       page_id, fetched_at, CAST(coalesce(len(resultsPage.results.event), 0) AS INTEGER) AS n_events,
       CAST(n_fetches AS INTEGER) AS n_fetches
FROM ranked WHERE rn = 1
