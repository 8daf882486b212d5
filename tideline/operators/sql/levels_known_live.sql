WITH levels AS (
    SELECT station, ts, loaded_at, reading_id, CASE WHEN isnan(value) THEN NULL ELSE value END AS value
    FROM readings WHERE lower(trim(variable)) = 'pwl'
), final AS (
    SELECT station, ts, value FROM levels
    QUALIFY row_number() OVER (PARTITION BY station, ts ORDER BY loaded_at DESC, reading_id DESC) = 1
), hours AS (
    SELECT station, unnest(generate_series(date_trunc('hour', min(ts)), date_trunc('hour', max(ts)), INTERVAL 1 HOUR)) AS issue_hour
    FROM levels GROUP BY station
), valid AS (
    SELECT station, issue_hour, ts, value FROM hours JOIN levels USING (station)
    WHERE ts <= issue_hour AND loaded_at <= issue_hour
    QUALIFY row_number() OVER (PARTITION BY station, issue_hour, ts ORDER BY loaded_at DESC, reading_id DESC) = 1
), newest AS (
    SELECT * FROM valid WHERE value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station, issue_hour ORDER BY ts DESC) = 1
)
SELECT h.station, h.issue_hour, n.ts AS known_ts, n.value AS known_level,
       epoch(h.issue_hour - n.ts) / 3600 AS age_hours, f.value AS final_level
FROM hours h LEFT JOIN newest n USING (station, issue_hour) LEFT JOIN final f ON f.station = h.station AND f.ts = n.ts
