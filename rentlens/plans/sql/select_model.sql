-- uses: contenders
SELECT study_id, best_name, rmse_limit::DOUBLE AS rmse_limit,
       count(*) FILTER (is_tied)::INTEGER AS n_tied,
       if(model_choice IS NULL,
          first(model_name ORDER BY test_mae, test_rmse, model_name) FILTER (is_tied),
          max(model_name) FILTER (model_key = model_choice)) AS chosen_name,
       CASE WHEN model_choice IS NULL THEN 'rule' WHEN chosen_name IS NULL THEN 'unavailable'
            ELSE 'manual' END AS chosen_by
FROM contenders LEFT JOIN studies USING (study_id)
GROUP BY study_id, best_name, contenders.rmse_limit, model_choice
