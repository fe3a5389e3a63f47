-- uses: usable_predictions, error_profile
WITH bands AS (
    SELECT *, round(sum(n_predictions) OVER (PARTITION BY study_id, model_key) / 5)::BIGINT AS band_size
    FROM error_profile
)
SELECT prediction_id, band_no, band_low, band_high, band_size,
       round(predicted_rent * ratio_low, 6) AS likely_low,
       round(predicted_rent * ratio_high, 6) AS likely_high,
       actual_rent BETWEEN likely_low AND likely_high AS covered
FROM usable_predictions AS p
LEFT JOIN bands AS b
    ON b.study_id = p.study_id AND b.model_key = p.model_key
   AND predicted_rent >= coalesce(band_low, 0) AND predicted_rent < coalesce(band_high, 'Infinity')
WHERE split_name = 'val'
