WITH {landed}, {model}
SELECT request_id, rank, lat, lon FROM recs
