WITH latest AS (
    SELECT * FROM result_submissions
    QUALIFY row_number() OVER (PARTITION BY study_id, model_name
                               ORDER BY submitted_at DESC, submission_id DESC) = 1
)
SELECT study_id, model_name,
       row_number() OVER (PARTITION BY study_id
                          ORDER BY registry_position NULLS LAST, submitted_at, submission_id)::INTEGER
           AS row_position,
       submission_id, train_rmse, cv_rmse, val_rmse, test_rmse, test_r2, test_mae, test_mdape
FROM latest LEFT JOIN model_registry USING (model_name)
