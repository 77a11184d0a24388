WITH split AS (
  SELECT file_name, string_split(content, chr(10)) AS pieces,
         CASE WHEN content = '' THEN 0 WHEN ends_with(content, chr(10)) THEN len(string_split(content, chr(10))) - 1
              ELSE len(string_split(content, chr(10))) END AS n
  FROM term_files WHERE NOT contains(file_name, 'new')
),
lines AS (
  SELECT file_name, unnest(generate_series(0, n - 1)) AS line_no, unnest(pieces[1:n]) AS line FROM split
),
ok AS (
  SELECT file_name, line_no,
         from_json(json_extract(line, '$.response.terms'), '[{"name":"VARCHAR"}]') AS t
  FROM lines WHERE json_valid(line) AND json_extract_string(line, '$.response.status.message') = 'Success'
),
terms AS (
  SELECT regexp_extract(file_name, 'artist_([^_.]*)', 1) AS aid, file_name, line_no,
         unnest(generate_series(0, len(t) - 1)) AS pos, unnest(t) AS term
  FROM ok
),
firsts AS (
  SELECT term.name AS genre, min(struct_pack(a := aid, f := file_name, l := line_no, p := pos)) AS fs
  FROM terms WHERE term.name IS NOT NULL GROUP BY 1
)
SELECT genre, CAST(row_number() OVER (ORDER BY fs, genre) - 1 AS INTEGER) AS genre_idx FROM firsts
