-- uses: contenders, select_model
SELECT study_id, model_name,
       row_number() OVER (PARTITION BY study_id ORDER BY test_rmse, model_name)::INTEGER AS board_rank,
       test_rmse, test_rmse_std, test_mdape, is_tied,
       coalesce(model_name = chosen_name, false) AS is_chosen,
       coalesce(model_key = 'baseline_locality_size', false) AS is_rule
FROM contenders JOIN select_model USING (study_id)
WHERE model_family IS DISTINCT FROM 'constant'
