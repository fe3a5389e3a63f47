-- uses: usable_predictions
SELECT study_id, model_key, run_no, split_name, count(*) AS n_predictions,
       sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae,
       if(min(actual_rent) = max(actual_rent), NULL, 1 - avg(miss * miss) / var_pop(actual_rent)) AS r2,
       100 * median(relative_miss) AS mdape
FROM usable_predictions
GROUP BY study_id, model_key, run_no, split_name
