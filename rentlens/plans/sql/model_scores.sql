-- uses: upsert_results, read_results
SELECT study_id, model_name, model_key, model_family,
       max(mean_value) FILTER (metric = 'train_rmse') AS train_rmse,
       max(mean_value) FILTER (metric = 'cv_rmse') AS cv_rmse,
       max(mean_value) FILTER (metric = 'test_rmse') AS test_rmse,
       max(std_value) FILTER (metric = 'test_rmse') AS test_rmse_std,
       max(mean_value) FILTER (metric = 'test_mae') AS test_mae,
       max(mean_value) FILTER (metric = 'test_mdape') AS test_mdape
FROM (SELECT study_id, model_name FROM upsert_results)
LEFT JOIN read_results USING (study_id, model_name)
LEFT JOIN model_registry USING (model_name)
GROUP BY ALL
