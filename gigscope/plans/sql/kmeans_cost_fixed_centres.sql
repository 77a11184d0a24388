WITH {landed}, {model}
SELECT (SELECT count(*) FROM artist_cluster) AS n_artists, (SELECT coalesce(sum(dist2), 0) FROM artist_cluster) AS artist_cost,
       (SELECT count(*) FROM venue_cluster) AS n_venues, (SELECT coalesce(sum(dist2), 0) FROM venue_cluster) AS venue_cost
