-- uses: usable_predictions
SELECT make_timestamp(epoch_us(scored_at))::DATE AS scored_day, model_key, count(*) AS n_predictions,
       avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse,
       100 * avg((relative_miss <= 0.2)::INTEGER) AS within_20_pct
FROM usable_predictions
WHERE split_name IN ('val', 'test')
GROUP BY scored_day, model_key
