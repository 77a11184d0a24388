WITH {landed}
SELECT page_id, event_pos, event_id, metro_id, venue_id, pos, artist_id, billing, bill_weight
FROM perf_flat
