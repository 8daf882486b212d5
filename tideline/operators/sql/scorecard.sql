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
), h AS (SELECT * FROM sc WHERE split = 'holdout'),
p AS (SELECT station, horizon, ts, actual AS pa, prediction AS pp FROM h WHERE model = 'persistence'),
m AS (SELECT h.station, h.horizon, h.model, 100 * sqrt(avg((actual - prediction) ^ 2)) AS rmse,
             CASE WHEN min(actual) < max(actual) THEN 1 - avg((actual - prediction) ^ 2) / var_pop(actual) END AS r2,
             100.0 * avg(CASE WHEN abs(actual - prediction) <= 0.15 THEN 1.0 ELSE 0.0 END) AS within15,
             sqrt(avg((actual - prediction) ^ 2)) AS rmse_m, sqrt(avg((pa - pp) ^ 2)) AS p_own
      FROM h LEFT JOIN p USING (station, horizon, ts)
      WHERE h.model IN ('xgboost', 'random_forest', 'lstm', 'ensemble') GROUP BY ALL),
mi AS (SELECT *, CASE WHEN p_own <> 0 THEN 100.0 * (1 - rmse_m / p_own) END AS imp FROM m),
w AS (SELECT station, horizon,
       max(CASE WHEN model = 'xgboost' THEN rmse END) AS xgboost_rmse, max(CASE WHEN model = 'xgboost' THEN r2 END) AS xgboost_r2,
       max(CASE WHEN model = 'xgboost' THEN within15 END) AS xgboost_within15, max(CASE WHEN model = 'xgboost' THEN imp END) AS xgboost_imp,
       max(CASE WHEN model = 'random_forest' THEN rmse END) AS random_forest_rmse, max(CASE WHEN model = 'random_forest' THEN r2 END) AS random_forest_r2,
       max(CASE WHEN model = 'random_forest' THEN within15 END) AS random_forest_within15, max(CASE WHEN model = 'random_forest' THEN imp END) AS random_forest_imp,
       max(CASE WHEN model = 'lstm' THEN rmse END) AS lstm_rmse, max(CASE WHEN model = 'lstm' THEN r2 END) AS lstm_r2,
       max(CASE WHEN model = 'lstm' THEN within15 END) AS lstm_within15, max(CASE WHEN model = 'lstm' THEN imp END) AS lstm_imp,
       max(CASE WHEN model = 'ensemble' THEN rmse END) AS ensemble_rmse, max(CASE WHEN model = 'ensemble' THEN r2 END) AS ensemble_r2,
       max(CASE WHEN model = 'ensemble' THEN within15 END) AS ensemble_within15, max(CASE WHEN model = 'ensemble' THEN imp END) AS ensemble_imp
      FROM mi GROUP BY ALL),
ps AS (SELECT station, horizon, count(*) AS samples, 100 * sqrt(avg((pa - pp) ^ 2)) AS persistence_rmse FROM p GROUP BY ALL)
SELECT ps.*, w.* EXCLUDE (station, horizon) FROM ps LEFT JOIN w USING (station, horizon)
