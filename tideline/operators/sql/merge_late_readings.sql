WITH norm AS (
    SELECT station, lower(trim(variable)) AS variable, ts,
           CASE WHEN isnan(value) THEN NULL ELSE value END AS value, loaded_at, reading_id FROM readings
    WHERE lower(trim(variable)) IN (SELECT variable FROM sensor_vars)
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY station, variable, ts ORDER BY loaded_at DESC, reading_id DESC) AS rn,
           min(loaded_at) OVER (PARTITION BY station, variable, ts) AS first_loaded_at
    FROM norm
)
SELECT station, variable, ts, value, reading_id, loaded_at, first_loaded_at FROM ranked WHERE rn = 1
