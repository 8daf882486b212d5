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
), t AS (SELECT DISTINCT station, ts FROM clean),
s AS (SELECT station, epoch_us(ts - lag(ts) OVER (PARTITION BY station ORDER BY ts)) / 1e6 AS step FROM t)
SELECT station, count(step) AS n_steps, count(*) FILTER (WHERE step > 3600) AS n_gaps,
       max(step) / 3600.0 AS max_step_hours, count(*) FILTER (WHERE step > 86400) AS n_over_24h
FROM s GROUP BY station
