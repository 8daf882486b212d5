WITH log AS (
    SELECT DISTINCT station, split, horizon, ts, actual, prediction,
           CASE WHEN model IN ('XGBoost', 'xgb') THEN 'xgboost' WHEN model IN ('Random Forest', 'RF') THEN 'random_forest'
                WHEN model IN ('Ensemble_Stacking', 'Stacking') THEN 'ensemble_stacking' ELSE lower(model) END AS model
    FROM forecast_log
), errors AS (
    SELECT horizon, model, split, actual - prediction AS e FROM log WHERE prediction IS NOT NULL
), bands AS (
    SELECT horizon, model, count(*) AS n, quantile_cont(e, 0.025) AS low, quantile_cont(e, 0.5) AS middle, quantile_cont(e, 0.975) AS high
    FROM errors WHERE split = 'validation' GROUP BY ALL
), holdout AS (
    SELECT horizon, model, count(*) AS holdout_n, 100.0 * count(*) FILTER (WHERE e BETWEEN low - 1e-9 AND high + 1e-9) / count(*) AS covered_pct
    FROM errors JOIN bands USING (horizon, model) WHERE split = 'holdout' GROUP BY ALL
)
SELECT horizon, model, n, low, middle, high, coalesce(holdout_n, 0) AS holdout_n, covered_pct FROM bands LEFT JOIN holdout USING (horizon, model)
