-- uses: usable_predictions
SELECT prediction_id, study_id, model_key, run_no, city, actual_rent, predicted_rent,
       actual_rent - predicted_rent AS residual,
       0.9 * min(least(actual_rent, predicted_rent)) OVER model AS axis_low,
       1.1 * max(greatest(actual_rent, predicted_rent)) OVER model AS axis_high,
       0.9 * min(least(actual_rent, predicted_rent)) OVER run AS run_axis_low,
       1.1 * max(greatest(actual_rent, predicted_rent)) OVER run AS run_axis_high
FROM usable_predictions
WHERE split_name = 'test'
WINDOW model AS (PARTITION BY study_id, model_key),
       run AS (PARTITION BY study_id, model_key, run_no)
