WITH t AS (
    SELECT *, coalesce(try_strptime(trim(time_text), '%Y-%m-%d %H:%M:%S'), try_strptime(trim(time_text), '%Y-%m-%dT%H:%M'),
                       try_strptime(trim(time_text), '%Y-%m-%d %H:%M')) AS ts
    FROM export_cells
    WHERE regexp_full_match(trim(time_text), '\d{4}-\d\d-\d\d( \d\d:\d\d(:[0-5]\d)?|T\d\d:\d\d)'))
SELECT split_part(column_name, '-', 1) AS station,
       lower(substr(column_name, strpos(column_name, '-') + 1)) AS variable, CAST(ts AS TIMESTAMP) AS ts,
       CASE WHEN lower(trim(cell_text)) IN ('', 'nan', '--', 'n/a') THEN NULL
            WHEN regexp_full_match(trim(cell_text), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trim(cell_text) AS DOUBLE) END AS value,
       file_name
FROM t WHERE ts IS NOT NULL AND strpos(column_name, '-') > 0
