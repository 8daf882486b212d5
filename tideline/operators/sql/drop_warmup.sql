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
), panel AS (
    SELECT station, hour,
           avg(value) FILTER (WHERE variable = 'pwl') AS pwl, avg(value) FILTER (WHERE variable = 'atp') AS atp,
           avg(value) FILTER (WHERE variable = 'wtp') AS wtp, avg(value) FILTER (WHERE variable = 'wsd') AS wsd,
           avg(value) FILTER (WHERE variable = 'wgt') AS wgt, avg(value) FILTER (WHERE variable = 'wdr') AS wdr,
           avg(value) FILTER (WHERE variable = 'bpr') AS bpr
    FROM clean GROUP BY station, hour
), sbounds AS (
    SELECT station, min(hour) AS a, max(hour) AS b FROM clean GROUP BY station
), sgrid AS (
    SELECT station, unnest(generate_series(a, b, INTERVAL 1 HOUR)) AS hour FROM sbounds
), grid AS (
    SELECT sgrid.station, sgrid.hour, pwl, atp, wtp, wsd, wgt, wdr, bpr
    FROM sgrid LEFT JOIN panel USING (station, hour)
)
SELECT station, hour, pwl FROM (SELECT *, row_number() OVER (PARTITION BY station ORDER BY hour) AS rn FROM grid) WHERE rn > 48
