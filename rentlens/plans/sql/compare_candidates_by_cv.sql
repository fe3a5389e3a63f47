-- uses: compare_candidates
SELECT * REPLACE (
    cv_rmse IS NOT NULL
        AND rank() OVER (PARTITION BY study_id, model_key ORDER BY round(cv_rmse, 6)) = 1 AS kept)
FROM compare_candidates
