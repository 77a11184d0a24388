WITH {landed}
SELECT p.metro_id, p.venue_id, a.genre_idx, sum(p.bill_weight * a.value) AS value
FROM perf_flat p JOIN artist_long a ON p.artist_id = a.artist_id
GROUP BY ALL
