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
), e AS (SELECT *, 100.0 * (prediction - actual) AS e, actual * 100.0 AS a FROM sc)
SELECT station, split, horizon, model, count(*) AS n, avg(e) AS bias, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae,
       CASE WHEN min(a) < max(a) THEN 1 - avg(e * e) / var_pop(a) END AS r2,
       CASE WHEN min(e) = max(e) THEN 0.0 ELSE stddev_pop(e) END AS std_e,
       100.0 * avg(CASE WHEN abs(e) <= 15 THEN 1.0 ELSE 0.0 END) AS within_15_pct,
       CASE WHEN count(*) >= 3 AND min(e) < max(e) THEN skewness(e) END AS skew,
       least(100.0, quantile_cont(abs(e), 0.995)) AS clip
FROM e GROUP BY station, split, horizon, model
