WITH {terms},
ok AS (SELECT * FROM parsed WHERE NOT contains(file_name, 'new') AND valid AND code <= 0),
ex AS (SELECT file_name, unnest(generate_series(0, len(terms) - 1)) AS pos, unnest(terms) AS t FROM ok)
SELECT regexp_extract(file_name, 'artist_([^_.]*)', 1) AS artist_id, 0 AS line_no, CAST(pos AS INTEGER) AS pos,
       t.name AS genre, t.frequency AS frequency, t.weight AS weight
FROM ex
