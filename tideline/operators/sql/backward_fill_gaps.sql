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
), ser_bounds AS (
    SELECT station, variable, min(hour) AS a, max(hour) AS b FROM hourly GROUP BY station, variable
), ser AS (
    SELECT s.station, s.variable, s.hour, h.value FROM (
        SELECT station, variable, unnest(generate_series(a, b, INTERVAL 1 HOUR)) AS hour FROM ser_bounds) s
    LEFT JOIN hourly h USING (station, variable, hour)
), anch AS (
    SELECT *,
        max(CASE WHEN value IS NOT NULL THEN hour END) OVER w_prev AS ph,
        min(CASE WHEN value IS NOT NULL THEN hour END) OVER w_next AS nh
    FROM ser
    WINDOW w_prev AS (PARTITION BY station, variable ORDER BY hour ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           w_next AS (PARTITION BY station, variable ORDER BY hour ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
), anchv AS (
    SELECT a.*, p.value AS pv, n.value AS nv FROM anch a
    LEFT JOIN hourly p ON p.station = a.station AND p.variable = a.variable AND p.hour = a.ph
    LEFT JOIN hourly n ON n.station = a.station AND n.variable = a.variable AND n.hour = a.nh
), f AS (
    SELECT station, variable, hour, value,
      CASE WHEN value IS NOT NULL THEN value WHEN nh IS NOT NULL AND date_diff('hour', hour, nh) <= 12 THEN nv END AS out
    FROM anchv)
SELECT station, variable, hour, out AS value, value IS NULL AND out IS NOT NULL AS filled FROM f
