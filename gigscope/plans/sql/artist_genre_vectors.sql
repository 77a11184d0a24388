SELECT t.id AS artist_id, g.genre_idx, sum(t.frequency * t.weight) AS value
FROM artist_terms t JOIN genres g ON t.name = g.genre
WHERE t.frequency IS NOT NULL AND t.weight IS NOT NULL
GROUP BY ALL
