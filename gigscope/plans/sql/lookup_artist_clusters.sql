WITH {landed}, {model}
SELECT r.request_id, r.artist_id, a.cluster FROM rec_requests r JOIN artist_cluster a ON r.artist_id = a.artist_id
