WITH norm AS (
    SELECT station, lower(trim(variable)) AS variable, ts,
           CASE WHEN isnan(value) THEN NULL ELSE value END AS value, loaded_at, reading_id FROM readings
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY station, variable, ts ORDER BY loaded_at DESC, reading_id DESC) AS rn,
           count(DISTINCT reading_id) OVER (PARTITION BY station, variable, ts) AS versions
    FROM norm WHERE variable IN (SELECT variable FROM sensor_vars)
)
SELECT r.station, r.variable, r.ts, r.value, r.reading_id, r.loaded_at,
       CASE WHEN r.value IS NULL THEN NULL ELSE r.value BETWEEN v.lower_limit AND v.upper_limit END AS in_range,
       CAST(versions AS INTEGER) AS versions
FROM ranked r JOIN sensor_vars v USING (variable) WHERE rn = 1
