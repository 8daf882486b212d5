SELECT station AS src, neighbor AS dst FROM station_links WHERE station <> neighbor
UNION
SELECT neighbor, station FROM station_links WHERE station <> neighbor
