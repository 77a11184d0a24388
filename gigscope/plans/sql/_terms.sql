files AS (
  SELECT file_name, content, split_part(content, chr(10), 1) AS line0,
         json_valid(split_part(content, chr(10), 1)) AS valid
  FROM term_files
),
parsed AS (
  SELECT *, CASE WHEN valid THEN TRY_CAST(json_extract_string(line0, '$.response.status.code') AS INTEGER) END AS code,
         CASE WHEN valid THEN from_json(json_extract(line0, '$.response.terms'),
                                        '[{"name":"VARCHAR","frequency":"DOUBLE","weight":"DOUBLE"}]') END AS terms
  FROM files
)
