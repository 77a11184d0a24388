parts AS (SELECT line, string_split(line, ';') AS f FROM ticks),
checked AS (
  SELECT line, f[1] AS t, f[2] AS pr, f[3] AS vo,
         CASE WHEN len(f) < 3 THEN 'fields'
              WHEN NOT (regexp_full_match(f[1], '[0-9]{8} [0-9]{6}')
                        AND try_strptime(f[1], '%Y%m%d %H%M%S') IS NOT NULL) THEN 'timestamp'
              WHEN NOT regexp_full_match(f[2], '[+-]?[0-9]+(\.[0-9]+)?') THEN 'price'
              WHEN NOT regexp_full_match(f[3], '[+-]?[0-9]+') OR TRY_CAST(f[3] AS INTEGER) IS NULL THEN 'volume'
         END AS reason
  FROM parts
),
bars AS (
  SELECT t[1:11] || CASE WHEN CAST(t[12:13] AS INTEGER) < 30 THEN '00' ELSE '30' END || '00' AS slot,
         CAST(sum(CAST(pr AS DECIMAL(38, 18))) AS DOUBLE) / count(*) AS avg_price,
         CAST(sum(CAST(vo AS BIGINT)) AS BIGINT) AS total_volume
  FROM checked WHERE reason IS NULL GROUP BY 1
)
