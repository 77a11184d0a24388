WITH {ticks}
SELECT '(' || slot || ',' || CAST(avg_price AS VARCHAR) || ',' || CAST(total_volume AS VARCHAR) || ')' AS line FROM bars
