WITH {landed},
firsts AS (
  SELECT CAST(e.performance[1].artist.id AS VARCHAR) AS artist_id, e.performance[1].artist.displayName AS artist_name,
         event_id, page_id
  FROM occ_flat WHERE coalesce(len(e.performance), 0) > 0 AND e.performance[1].artist.id IS NOT NULL
)
SELECT artist_id, arg_min(artist_name, (event_id IS NULL, event_id, page_id)) AS artist_name, count(*) AS n_events
FROM firsts
WHERE NOT EXISTS (SELECT 1 FROM term_files f WHERE f.file_name = 'artist_' || firsts.artist_id || '.txt')
GROUP BY artist_id
