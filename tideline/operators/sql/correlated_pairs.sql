WITH norm AS (
    SELECT station, lower(trim(variable)) AS variable, ts, date_trunc('hour', ts) AS hour,
           CASE WHEN isnan(value) THEN NULL ELSE value END AS value, loaded_at, reading_id
    FROM readings
), clean AS (
    SELECT station, variable, ts, hour, value, loaded_at, reading_id FROM (
        SELECT *, row_number() OVER (PARTITION BY station, variable, ts
                                     ORDER BY loaded_at DESC, reading_id DESC) AS rn
        FROM norm) WHERE rn = 1
), hourly AS (
    SELECT station, variable, hour, avg(value) AS value FROM clean GROUP BY station, variable, hour
), g AS (
    SELECT date_diff('hour', min(hour), max(hour)) + 1 AS g FROM clean
), lv AS (SELECT station, hour, value FROM hourly WHERE variable = 'pwl' AND value IS NOT NULL),
st AS (SELECT DISTINCT station FROM lv),
pairs AS (SELECT a.station AS station_a, b.station AS station_b FROM st a JOIN st b ON a.station <> b.station),
j AS (SELECT a.station AS station_a, b.station AS station_b, a.value AS x, b.value AS y
      FROM lv a JOIN lv b ON a.hour = b.hour AND a.station <> b.station),
agg AS (SELECT station_a, station_b, count(*) AS n, corr(x, y) AS r0, min(x) < max(x) AS vx, min(y) < max(y) AS vy
        FROM j GROUP BY ALL),
corr AS (SELECT p.station_a, p.station_b, coalesce(n, 0) AS n,
         CASE WHEN n >= 2 AND vx AND vy THEN r0 END AS r FROM pairs p LEFT JOIN agg USING (station_a, station_b))
SELECT station_a, station_b, r FROM corr WHERE station_a < station_b AND r > 0.8
