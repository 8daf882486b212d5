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
), p AS (SELECT station, horizon, ts, actual, prediction AS persistence FROM fc
           WHERE split = 'holdout' AND model = 'persistence')
SELECT p.station, p.horizon, p.ts, p.actual, p.persistence,
       (SELECT prediction FROM fc f WHERE f.split = 'holdout' AND f.model = 'xgboost' AND f.station = p.station AND f.horizon = p.horizon AND f.ts = p.ts) AS xgboost,
       (SELECT prediction FROM fc f WHERE f.split = 'holdout' AND f.model = 'random_forest' AND f.station = p.station AND f.horizon = p.horizon AND f.ts = p.ts) AS random_forest,
       (SELECT prediction FROM fc f WHERE f.split = 'holdout' AND f.model = 'lstm' AND f.station = p.station AND f.horizon = p.horizon AND f.ts = p.ts) AS lstm,
       (SELECT prediction FROM fc f WHERE f.split = 'holdout' AND f.model = 'ensemble' AND f.station = p.station AND f.horizon = p.horizon AND f.ts = p.ts) AS ensemble
FROM p
