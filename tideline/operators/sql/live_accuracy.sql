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
), hourly AS (
    SELECT station, date_trunc('hour', ts) AS hour, avg(value) AS level FROM final GROUP BY ALL
)
SELECT n.station, horizon, count(*) AS n, sqrt(avg((n.value - later.level) ^ 2)) AS live_rmse,
       sqrt(avg((now.level - later.level) ^ 2)) AS hindsight_rmse, avg(epoch(issue_hour - n.ts) / 3600) AS mean_age_hours
FROM newest n CROSS JOIN (SELECT unnest([1, 6, 12]) AS horizon)
JOIN hourly now ON now.station = n.station AND now.hour = issue_hour
JOIN hourly later ON later.station = n.station AND later.hour = issue_hour + to_hours(horizon)
WHERE now.level IS NOT NULL AND later.level IS NOT NULL GROUP BY ALL
