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
), pres AS (
    SELECT station, variable, bool_or(ts < TIMESTAMP '2025-01-01 00:00:00') AS tr,
           bool_or(ts >= TIMESTAMP '2025-01-01 00:00:00') AS nw FROM clean GROUP BY ALL
)
SELECT variable, count(*) FILTER (WHERE tr) AS n_train, count(*) FILTER (WHERE nw) AS n_new,
       coalesce(list_sort(list(station) FILTER (WHERE tr AND NOT nw)), []) AS lost,
       coalesce(list_sort(list(station) FILTER (WHERE nw AND NOT tr)), []) AS gained
FROM pres GROUP BY variable
