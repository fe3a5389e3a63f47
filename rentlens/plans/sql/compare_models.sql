-- uses: model_scores
SELECT study_id, model_name,
       if(test_rmse IS NULL, NULL, row_number() OVER (study ORDER BY test_rmse, model_name))::INTEGER
           AS rmse_rank,
       train_rmse, cv_rmse, test_rmse, test_mdape, cv_rmse - train_rmse AS overfit_gap,
       test_rmse / nullif(max(test_rmse) FILTER (model_key = 'baseline_locality_size') OVER study, 0) - 1
           AS rmse_vs_rule,
       test_mdape - max(test_mdape) FILTER (model_key = 'baseline_locality_size') OVER study
           AS mdape_vs_rule
FROM model_scores
WINDOW study AS (PARTITION BY study_id)
