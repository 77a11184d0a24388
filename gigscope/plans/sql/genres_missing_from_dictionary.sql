SELECT t.name, count(*) AS term_rows, count(DISTINCT t.id) AS n_artists,
       EXISTS (SELECT 1 FROM genres g2 WHERE g2.genre = lower(trim(t.name, ' '))) AS folded_match
FROM artist_terms t
WHERE t.name IS NOT NULL AND NOT EXISTS (SELECT 1 FROM genres g WHERE g.genre = t.name)
GROUP BY t.name
