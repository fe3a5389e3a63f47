-- uses: model_scores
SELECT *, first(model_name) OVER ranking AS best_name,
       first(test_rmse::DECIMAL(30, 8) + test_rmse_std::DECIMAL(30, 8)) OVER ranking AS rmse_limit,
       test_rmse::DECIMAL(30, 8) <= rmse_limit AS is_tied
FROM model_scores
WHERE test_rmse IS NOT NULL AND test_mae IS NOT NULL
WINDOW ranking AS (PARTITION BY study_id ORDER BY test_rmse, model_name)
