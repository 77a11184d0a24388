WITH {terms},
classified AS (
  SELECT file_name, content,
         CASE WHEN contains(file_name, 'new') THEN 'derived'
              WHEN NOT valid THEN 'malformed'
              WHEN code IS NULL OR code > 0 THEN 'failed_status'
              WHEN coalesce(len(terms), 0) = 0 THEN 'no_terms'
              ELSE 'ok' END AS outcome,
         coalesce(len(terms), 0) AS nt
  FROM parsed
)
SELECT file_name, outcome, CAST(CASE WHEN outcome = 'ok' THEN nt ELSE 0 END AS INTEGER) AS n_terms,
       CAST(CASE WHEN content = '' THEN 0
                 WHEN ends_with(content, chr(10)) THEN len(string_split(content, chr(10))) - 1
                 ELSE len(string_split(content, chr(10))) END AS INTEGER) AS n_lines
FROM classified
