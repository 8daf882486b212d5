WITH canon AS (
    SELECT station, split, horizon,
           CASE model WHEN 'XGBoost' THEN 'xgboost' WHEN 'xgb' THEN 'xgboost'
                      WHEN 'Random Forest' THEN 'random_forest' WHEN 'RF' THEN 'random_forest'
                      WHEN 'LSTM' THEN 'lstm' WHEN 'GNN' THEN 'gnn' WHEN 'Persistence' THEN 'persistence'
                      WHEN 'Ensemble_Stacking' THEN 'ensemble_stacking' WHEN 'Stacking' THEN 'ensemble_stacking'
                      ELSE lower(model) END AS model,
           ts, actual, prediction, run_id
    FROM forecast_log
), fc AS (
    SELECT station, split, horizon, model, ts, actual, prediction, run_id FROM (
        SELECT *, row_number() OVER (PARTITION BY station, split, horizon, model, ts
                                     ORDER BY run_id DESC, actual DESC, prediction DESC) AS rn
        FROM (SELECT DISTINCT * FROM canon)) WHERE rn = 1
), sc AS (
    SELECT * FROM fc WHERE prediction IS NOT NULL
), rm AS (SELECT station, split, horizon, model, sqrt(avg((actual - prediction) ^ 2)) AS rmse,
                CASE WHEN min(actual) < max(actual) THEN 1 - avg((actual - prediction) ^ 2) / var_pop(actual) END AS r2
           FROM sc GROUP BY ALL)
SELECT station, split, horizon, model, rmse FROM (
    SELECT *, row_number() OVER (PARTITION BY station, split, horizon ORDER BY rmse, model) AS rn FROM rm) WHERE rn = 1
