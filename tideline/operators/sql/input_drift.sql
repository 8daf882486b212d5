WITH norm AS (
    SELECT station, lower(trim(variable)) AS variable, ts, date_trunc('hour', ts) AS hour,
           CASE WHEN isnan(value) THEN NULL ELSE value END AS value, loaded_at, reading_id
    FROM readings WHERE station IS NOT NULL
), clean AS (
    SELECT station, variable, ts, hour, value FROM norm
    QUALIFY row_number() OVER (PARTITION BY station, variable, ts ORDER BY loaded_at DESC, reading_id DESC) = 1
), later AS (
    SELECT split_part(column_name, '-', 1) AS station, lower(trim(substr(column_name, strpos(column_name, '-') + 1))) AS variable,
           TRY_CAST(trim(cell_text) AS DOUBLE) AS value
    FROM later_cells
    WHERE regexp_full_match(trim(time_text), '\d{4}-\d\d-\d\d( \d\d:\d\d(:[0-5]\d)?|T\d\d:\d\d)')
      AND regexp_full_match(trim(cell_text), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND strpos(column_name, '-') > 0
), both_periods AS (
    SELECT station, variable, value, true AS train FROM clean WHERE value IS NOT NULL
    UNION ALL SELECT station, variable, value, false FROM later
), shares AS (
    SELECT station, variable,
           count(*) FILTER (train) OVER upto / nullif(count(*) FILTER (train) OVER every, 0)
           - count(*) FILTER (NOT train) OVER upto / nullif(count(*) FILTER (NOT train) OVER every, 0) AS apart
    FROM both_periods
    WINDOW upto AS (PARTITION BY station, variable ORDER BY value), every AS (PARTITION BY station, variable)
), distances AS (
    SELECT station, variable, max(abs(apart)) AS distance FROM shares GROUP BY station, variable
), moments AS (
    SELECT station, variable, count(*) FILTER (train) AS n_train, count(*) FILTER (NOT train) AS n_later,
           CASE WHEN min(value) FILTER (train) < max(value) FILTER (train)
                THEN (avg(value) FILTER (NOT train) - avg(value) FILTER (train)) / stddev_pop(value) FILTER (train) END AS shift
    FROM both_periods GROUP BY station, variable)
SELECT station, variable, n_train, n_later, shift, distance FROM moments JOIN distances USING (station, variable)
