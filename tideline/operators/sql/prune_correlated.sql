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
           avg(value) FILTER (WHERE variable = 'pwl') AS pwl, bool_or(variable = 'pwl') AS r_pwl,
           avg(value) FILTER (WHERE variable = 'atp') AS atp, bool_or(variable = 'atp') AS r_atp,
           avg(value) FILTER (WHERE variable = 'wtp') AS wtp, bool_or(variable = 'wtp') AS r_wtp,
           avg(value) FILTER (WHERE variable = 'wsd') AS wsd, bool_or(variable = 'wsd') AS r_wsd,
           avg(value) FILTER (WHERE variable = 'wgt') AS wgt, bool_or(variable = 'wgt') AS r_wgt,
           avg(value) FILTER (WHERE variable = 'wdr') AS wdr, bool_or(variable = 'wdr') AS r_wdr,
           avg(value) FILTER (WHERE variable = 'bpr') AS bpr, bool_or(variable = 'bpr') AS r_bpr
    FROM clean GROUP BY station, hour
), carry AS (
    SELECT station, bool_or(r_pwl) AS c_pwl, bool_or(r_atp) AS c_atp, bool_or(r_wtp) AS c_wtp, bool_or(r_wsd) AS c_wsd, bool_or(r_wgt) AS c_wgt, bool_or(r_wdr) AS c_wdr, bool_or(r_bpr) AS c_bpr FROM panel GROUP BY station
), comp AS (
    SELECT p.* FROM panel p JOIN carry c USING (station) WHERE (pwl IS NOT NULL OR NOT c_pwl) AND (atp IS NOT NULL OR NOT c_atp) AND (wtp IS NOT NULL OR NOT c_wtp) AND (wsd IS NOT NULL OR NOT c_wsd) AND (wgt IS NOT NULL OR NOT c_wgt) AND (wdr IS NOT NULL OR NOT c_wdr) AND (bpr IS NOT NULL OR NOT c_bpr)
), long AS (
    UNPIVOT (SELECT station, hour, pwl, atp, wtp, wsd, wgt, wdr, bpr FROM comp) ON pwl, atp, wtp, wsd, wgt, wdr, bpr INTO NAME variable VALUE value
), ord AS (
    SELECT * FROM (VALUES (0, 'pwl'), (1, 'atp'), (2, 'wtp'), (3, 'wsd'), (4, 'wgt'), (5, 'wdr'), (6, 'bpr')) t(pos, variable)
), lv AS (
    SELECT l.*, o.pos FROM long l JOIN ord o USING (variable)
), pairs AS (
    SELECT a.station, b.variable, count(*) AS n, corr(a.value, b.value) AS r0,
           min(a.value) < max(a.value) AS va, min(b.value) < max(b.value) AS vb
    FROM lv a JOIN lv b ON a.station = b.station AND a.hour = b.hour AND a.pos < b.pos
    GROUP BY a.station, a.variable, b.variable
), r AS (
    SELECT station, variable, CASE WHEN n >= 2 AND va AND vb THEN r0 END AS r FROM pairs
), per AS (
    SELECT station, variable, max(r) AS max_r, bool_or(r > 0.95) AS dropped FROM r GROUP BY station, variable
), listed AS (
    SELECT station, 'pwl' AS variable FROM carry WHERE c_pwl
    UNION ALL SELECT station, 'atp' AS variable FROM carry WHERE c_atp
    UNION ALL SELECT station, 'wtp' AS variable FROM carry WHERE c_wtp
    UNION ALL SELECT station, 'wsd' AS variable FROM carry WHERE c_wsd
    UNION ALL SELECT station, 'wgt' AS variable FROM carry WHERE c_wgt
    UNION ALL SELECT station, 'wdr' AS variable FROM carry WHERE c_wdr
    UNION ALL SELECT station, 'bpr' AS variable FROM carry WHERE c_bpr
)
SELECT l.station, l.variable, NOT coalesce(p.dropped, false) AS kept, p.max_r
FROM listed l LEFT JOIN per p USING (station, variable)
