WITH {landed}, {model}
SELECT r.request_id, r.artist_id, a.feature FROM rec_requests r JOIN artist_table a ON r.artist_id = a.artist_id
