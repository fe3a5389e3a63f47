-- uses: upsert_results
WITH cells AS (
    SELECT * FROM upsert_results
    UNPIVOT INCLUDE NULLS (
        cell FOR metric IN (train_rmse, cv_rmse, val_rmse, test_rmse, test_r2, test_mae, test_mdape))
    QUALIFY bool_and(regexp_full_match(coalesce(cell, ''), '-?\d+(\.\d+)? ± \d+(\.\d+)?'))
        OVER (PARTITION BY study_id, metric)
)
SELECT study_id, model_name, metric, split_part(cell, ' ± ', 1)::DOUBLE AS mean_value,
       split_part(cell, ' ± ', 2)::DOUBLE AS std_value
FROM cells
