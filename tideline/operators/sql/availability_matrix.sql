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
), prof AS (
    SELECT station, variable, count(value) AS valid_count,
           (SELECT g FROM g) - count(value) AS missing_count,
           100.0 * ((SELECT g FROM g) - count(value)) / (SELECT g FROM g) AS missing_pct,
           avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min, max(value) AS max
    FROM hourly GROUP BY station, variable
)
SELECT station, max(missing_pct) FILTER (WHERE variable = 'atp') AS atp, max(missing_pct) FILTER (WHERE variable = 'wtp') AS wtp,
       max(missing_pct) FILTER (WHERE variable = 'wsd') AS wsd, max(missing_pct) FILTER (WHERE variable = 'wgt') AS wgt,
       max(missing_pct) FILTER (WHERE variable = 'wdr') AS wdr, max(missing_pct) FILTER (WHERE variable = 'bpr') AS bpr
FROM prof GROUP BY station
