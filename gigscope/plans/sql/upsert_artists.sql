WITH {landed}, {model}, {terms},
ok AS (SELECT * FROM parsed WHERE NOT contains(file_name, 'new') AND valid AND code <= 0),
ex AS (SELECT file_name, unnest(terms) AS t FROM ok),
flat AS (SELECT regexp_extract(file_name, 'artist_([^_.]*)', 1) AS artist_id, t.name AS name, t.frequency, t.weight FROM ex),
crawl_long AS (
  SELECT f.artist_id, g.genre_idx, sum(f.frequency * f.weight) AS value
  FROM flat f JOIN genres g ON f.name = g.genre GROUP BY ALL
),
crawl AS (
  SELECT x.artist_id,
         map_from_entries(list_filter(list(struct_pack(k := c.genre_idx, v := c.value) ORDER BY c.genre_idx),
                                      lambda e: e.k IS NOT NULL)) AS feature
  FROM (SELECT DISTINCT artist_id FROM flat) x LEFT JOIN crawl_long c USING (artist_id) GROUP BY x.artist_id
)
SELECT artist_id, feature, 'crawl' AS source FROM crawl
UNION ALL
SELECT artist_id, feature, 'history' AS source FROM artist_table WHERE artist_id NOT IN (SELECT artist_id FROM crawl)
