WITH norm AS (
    SELECT station, lower(trim(variable)) AS variable, ts, date_trunc('hour', ts) AS hour,
           CASE WHEN isnan(value) THEN NULL ELSE value END AS value, loaded_at, reading_id
    FROM readings WHERE station IS NOT NULL
), clean AS (
    SELECT station, variable, ts, hour, value FROM norm
    QUALIFY row_number() OVER (PARTITION BY station, variable, ts ORDER BY loaded_at DESC, reading_id DESC) = 1
), hourly AS (
    SELECT station, variable, hour, avg(value) AS value FROM clean GROUP BY ALL
), series AS (
    SELECT station, variable, unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM hourly GROUP BY station, variable
), measured AS (
    SELECT s.*, h.value FROM series s LEFT JOIN hourly h USING (station, variable, hour)
), around AS (
    SELECT *, max(hour) FILTER (value IS NOT NULL) OVER back AS ph, min(hour) FILTER (value IS NOT NULL) OVER ahead AS nh
    FROM measured
    WINDOW back AS (PARTITION BY station, variable ORDER BY hour),
           ahead AS (PARTITION BY station, variable ORDER BY hour ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
), step1 AS (
    SELECT a.station, a.variable, a.hour, a.value AS measured,
           CASE WHEN date_diff('hour', a.ph, a.hour) <= 12 THEN p.value END AS causal_value,
           CASE WHEN a.value IS NOT NULL THEN a.value WHEN date_diff('hour', a.ph, a.hour) > 6 THEN NULL WHEN a.nh IS NULL THEN p.value
                ELSE p.value + (n.value - p.value) * date_diff('hour', a.ph, a.hour) / date_diff('hour', a.ph, a.nh) END AS v1
    FROM around a LEFT JOIN hourly p ON (p.station, p.variable, p.hour) = (a.station, a.variable, a.ph)
    LEFT JOIN hourly n ON (n.station, n.variable, n.hour) = (a.station, a.variable, a.nh)
), step2 AS (
    SELECT *, coalesce(v1, last_value(v1 IGNORE NULLS) OVER (PARTITION BY station, variable ORDER BY hour ROWS BETWEEN 12 PRECEDING AND CURRENT ROW)) AS v2
    FROM step1
), step3 AS (
    SELECT *, coalesce(v2, first_value(v2 IGNORE NULLS) OVER (PARTITION BY station, variable ORDER BY hour ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)) AS v3
    FROM step2)
SELECT station, variable, hour, v3 AS value,
       CASE WHEN measured IS NOT NULL THEN 'measured' WHEN v1 IS NOT NULL THEN 'interpolated' WHEN v2 IS NOT NULL THEN 'forward'
            WHEN v3 IS NOT NULL THEN 'backward' END AS origin, causal_value
FROM step3
