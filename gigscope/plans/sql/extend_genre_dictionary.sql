WITH new AS (
  SELECT DISTINCT name FROM artist_terms t
  WHERE name IS NOT NULL AND NOT EXISTS (SELECT 1 FROM genres g WHERE g.genre = t.name)
)
SELECT genre, genre_idx, false AS is_new FROM genres
UNION ALL
SELECT name AS genre, CAST((SELECT count(*) FROM genres) + row_number() OVER (ORDER BY name) - 1 AS INTEGER),
       true FROM new
