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
), hrs AS (
    SELECT unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM clean)
SELECT hour, CAST(hour(hour) AS INTEGER) AS hour_of_day, CAST(isodow(hour) - 1 AS INTEGER) AS weekday,
       CAST(month(hour) AS INTEGER) AS month, CAST(dayofyear(hour) AS INTEGER) AS day_of_year,
       sin(2 * pi() * hour(hour) / 24) AS hour_sin, cos(2 * pi() * hour(hour) / 24) AS hour_cos,
       sin(2 * pi() * dayofyear(hour) / 365) AS doy_sin, cos(2 * pi() * dayofyear(hour) / 365) AS doy_cos,
       sin(2 * pi() * month(hour) / 12) AS month_sin, cos(2 * pi() * month(hour) / 12) AS month_cos
FROM hrs
