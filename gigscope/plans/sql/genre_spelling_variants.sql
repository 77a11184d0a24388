WITH names AS (SELECT name, count(*) AS rows FROM artist_terms WHERE name IS NOT NULL GROUP BY name),
folds AS (SELECT lower(trim(name, ' ')) AS folded, CAST(count(*) AS INTEGER) AS n_spellings, sum(rows) AS term_rows
          FROM names GROUP BY 1 HAVING count(*) >= 2)
SELECT folded, n_spellings, term_rows, EXISTS (SELECT 1 FROM genres g WHERE g.genre = folds.folded) AS in_dictionary
FROM folds
