WITH t AS (
  SELECT t.*, g.genre IS NOT NULL AS known,
         EXISTS (SELECT 1 FROM genres g2 WHERE g2.genre = lower(trim(t.name, ' '))) AS fold_known
  FROM artist_terms t LEFT JOIN genres g ON t.name = g.genre
)
SELECT count(*) AS n_rows, count(DISTINCT id) AS n_artists,
       count(*) FILTER (WHERE name IS NULL) AS null_name,
       count(*) FILTER (WHERE frequency IS NULL) AS null_frequency,
       count(*) FILTER (WHERE weight IS NULL) AS null_weight,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT id, name, frequency, weight FROM artist_terms)) AS repeat_rows,
       count(*) FILTER (WHERE name IS NOT NULL AND NOT known) AS unknown_genre_rows,
       count(*) FILTER (WHERE name IS NOT NULL AND trim(name, ' ') <> name) AS padded_rows,
       count(*) FILTER (WHERE name IS NOT NULL AND NOT known AND fold_known) AS variant_rows
FROM t
