WITH r AS (SELECT split, model AS raw_model, count(*) AS n_rows FROM forecast_log GROUP BY ALL),
u AS (SELECT split, model AS raw_model, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM forecast_log) GROUP BY ALL)
SELECT r.split, r.raw_model,
       CASE raw_model WHEN 'XGBoost' THEN 'xgboost' WHEN 'xgb' THEN 'xgboost'
                      WHEN 'Random Forest' THEN 'random_forest' WHEN 'RF' THEN 'random_forest'
                      WHEN 'LSTM' THEN 'lstm' WHEN 'GNN' THEN 'gnn' WHEN 'Persistence' THEN 'persistence'
                      WHEN 'Ensemble_Stacking' THEN 'ensemble_stacking' WHEN 'Stacking' THEN 'ensemble_stacking'
                      ELSE lower(raw_model) END AS model,
       n_rows, n_distinct
FROM r JOIN u USING (split, raw_model)
