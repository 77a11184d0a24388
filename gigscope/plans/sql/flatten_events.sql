WITH {landed}
SELECT page_id, pos, event_id, metro_id, venue_id, e.start.date AS start_date,
       CAST(coalesce(len(e.performance), 0) AS INTEGER) AS n_performances
FROM occ_flat
