WITH {landed}
SELECT event_id, CAST(count(*) AS INTEGER) AS n_occurrences, CAST(count(DISTINCT page_id) AS INTEGER) AS n_pages,
       count(DISTINCT coalesce(CAST(to_json(e.performance) AS VARCHAR), 'null')) = 1 AS same_lineup
FROM occ_flat WHERE event_id IS NOT NULL
GROUP BY event_id HAVING count(*) > 1
