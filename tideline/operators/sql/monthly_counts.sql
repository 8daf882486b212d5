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
), hrs AS (SELECT DISTINCT station, hour FROM clean),
b AS (SELECT station, date_trunc('month', min(hour)) AS a, date_trunc('month', max(hour)) AS z FROM hrs GROUP BY station),
months AS (SELECT station, CAST(last_day(unnest(generate_series(a, z, INTERVAL 1 MONTH))) AS DATE) AS month_end FROM b),
cnt AS (SELECT station, CAST(last_day(hour) AS DATE) AS month_end, count(*) AS n FROM hrs GROUP BY ALL)
SELECT m.station, m.month_end, coalesce(c.n, 0) AS n_hours FROM months m LEFT JOIN cnt c USING (station, month_end)
