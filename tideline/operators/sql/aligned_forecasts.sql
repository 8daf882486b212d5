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
), w AS (
    SELECT station, horizon, ts, max(actual) AS actual,
           max(prediction) FILTER (WHERE model = 'xgboost') AS xgboost,
           max(prediction) FILTER (WHERE model = 'random_forest') AS random_forest,
           max(prediction) FILTER (WHERE model = 'lstm') AS lstm, max(prediction) FILTER (WHERE model = 'gnn') AS gnn
    FROM fc WHERE split = 'validation' AND model IN ('xgboost', 'random_forest', 'lstm', 'gnn') GROUP BY ALL)
SELECT * FROM w WHERE xgboost IS NOT NULL AND random_forest IS NOT NULL AND lstm IS NOT NULL AND gnn IS NOT NULL
