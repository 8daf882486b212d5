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
), p AS (SELECT station, split, horizon, ts, actual AS pa, prediction AS pp FROM sc WHERE model = 'persistence'),
j AS (SELECT s.*, p.pa, p.pp FROM sc s JOIN p USING (station, split, horizon, ts) WHERE s.model <> 'persistence'),
a AS (SELECT station, split, horizon, model, count(*) AS n, sqrt(avg((actual - prediction) ^ 2)) AS rmse,
             sqrt(avg((pa - pp) ^ 2)) AS persistence_rmse FROM j GROUP BY ALL)
SELECT *, CASE WHEN persistence_rmse <> 0 THEN 100.0 * (1 - rmse / persistence_rmse) END AS skill_pct FROM a
