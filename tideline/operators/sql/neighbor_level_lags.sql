WITH norm AS (
    SELECT station, lower(trim(variable)) AS variable, ts, date_trunc('hour', ts) AS hour,
           CASE WHEN isnan(value) THEN NULL ELSE value END AS value, loaded_at, reading_id
    FROM readings WHERE station IS NOT NULL
), clean AS (
    SELECT station, variable, ts, hour, value FROM norm
    QUALIFY row_number() OVER (PARTITION BY station, variable, ts ORDER BY loaded_at DESC, reading_id DESC) = 1
), levels AS (
    SELECT station, hour, avg(value) AS value FROM clean WHERE variable = 'pwl' GROUP BY station, hour
), grid AS (
    SELECT station, unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM clean GROUP BY station
), roles AS (
    SELECT station, min(neighbor) FILTER (role = 'north') AS north, min(neighbor) FILTER (role = 'bay') AS bay,
           min(neighbor) FILTER (role = 'gulf') AS gulf FROM station_links GROUP BY station)
SELECT g.station, g.hour, north1.value AS north_lag_1, north6.value AS north_lag_6, bay1.value AS bay_lag_1, bay6.value AS bay_lag_6, gulf1.value AS gulf_lag_1, gulf6.value AS gulf_lag_6
FROM grid g LEFT JOIN roles r USING (station)
LEFT JOIN levels north1 ON north1.station = r.north AND north1.hour = g.hour - INTERVAL 1 HOUR
LEFT JOIN levels north6 ON north6.station = r.north AND north6.hour = g.hour - INTERVAL 6 HOUR
LEFT JOIN levels bay1 ON bay1.station = r.bay AND bay1.hour = g.hour - INTERVAL 1 HOUR
LEFT JOIN levels bay6 ON bay6.station = r.bay AND bay6.hour = g.hour - INTERVAL 6 HOUR
LEFT JOIN levels gulf1 ON gulf1.station = r.gulf AND gulf1.hour = g.hour - INTERVAL 1 HOUR
LEFT JOIN levels gulf6 ON gulf6.station = r.gulf AND gulf6.hour = g.hour - INTERVAL 6 HOUR
