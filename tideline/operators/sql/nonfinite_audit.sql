SELECT station, lower(trim(variable)) AS variable, count(*) AS n_rows,
       count(*) FILTER (WHERE value IS NULL) AS n_null, count(*) FILTER (WHERE isnan(value)) AS n_nan,
       count(*) FILTER (WHERE isinf(value)) AS n_inf,
       count(*) FILTER (WHERE value IS NOT NULL AND NOT isnan(value) AND NOT isinf(value)) AS n_finite
FROM readings GROUP BY ALL
