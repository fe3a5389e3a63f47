-- uses: summarize_runs
WITH candidates AS (
    SELECT study_id, model_key, candidate, count(DISTINCT run_no) AS runs FROM run_scores GROUP BY ALL
), means AS (
    SELECT study_id, model_key, candidate, runs AS n_runs,
           max(mean_value) FILTER (metric = 'cv_rmse') AS cv_rmse,
           max(mean_value) FILTER (metric = 'val_rmse') AS val_rmse,
           max(mean_value) FILTER (metric = 'test_rmse') AS test_rmse,
           max(std_value) FILTER (metric = 'test_rmse' AND s.n_runs > 1) AS test_rmse_std,
           max(mean_value) FILTER (metric = 'test_mae') AS test_mae
    FROM candidates LEFT JOIN summarize_runs AS s USING (study_id, model_key, candidate)
    GROUP BY study_id, model_key, candidate, runs
)
SELECT *, coalesce(round(test_rmse, 6)
                   = min(round(test_rmse, 6)) OVER (PARTITION BY study_id, model_key), false) AS kept
FROM means
