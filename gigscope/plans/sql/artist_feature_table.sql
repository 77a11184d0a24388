WITH {landed}, {model}
SELECT artist_id, feature FROM artist_table
