WITH {landed}, {model}
SELECT t.artist_id, t.feature, c.cluster FROM artist_table t JOIN artist_cluster c USING (artist_id)
