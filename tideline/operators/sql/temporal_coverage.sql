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
), per AS (
    SELECT station, variable, count(DISTINCT hour) AS n_hours, min(ts) AS first_ts, max(ts) AS last_ts,
           min(hour) AS fh, max(hour) AS lh FROM clean GROUP BY station, variable
), d AS (
    SELECT *, CAST(floor(epoch_us(last_ts - first_ts) / 86400000000.0) AS BIGINT) AS days FROM per
)
SELECT station, variable, n_hours, first_ts, last_ts, days,
       CASE WHEN days > 0 THEN 100.0 * n_hours / (24 * days) END AS coverage_pct,
       100.0 * n_hours / (date_diff('hour', fh, lh) + 1) AS exact_coverage_pct
FROM d
