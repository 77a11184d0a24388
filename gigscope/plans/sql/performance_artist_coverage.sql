WITH {landed},
known AS (SELECT DISTINCT id AS artist_id FROM artist_terms),
vec AS (SELECT DISTINCT artist_id FROM artist_long)
SELECT p.metro_id,
       count(p.artist_id) AS n_performances,
       count(*) FILTER (WHERE p.artist_id IS NULL) AS n_null_artist,
       count(*) FILTER (WHERE p.artist_id IS NOT NULL AND k.artist_id IS NULL) AS n_unknown,
       count(*) FILTER (WHERE p.artist_id IS NOT NULL AND v.artist_id IS NULL) AS n_no_vector,
       count(DISTINCT p.artist_id) AS n_artists
FROM perf_flat p LEFT JOIN known k ON p.artist_id = k.artist_id LEFT JOIN vec v ON p.artist_id = v.artist_id
GROUP BY p.metro_id
