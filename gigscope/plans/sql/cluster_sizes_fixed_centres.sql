WITH {landed}, {model}
SELECT cn.c AS cluster,
       (SELECT count(*) FROM artist_cluster a WHERE a.cluster = cn.c) AS n_artists,
       (SELECT count(*) FROM venue_cluster v WHERE v.cluster = cn.c) AS n_venues
FROM cn
