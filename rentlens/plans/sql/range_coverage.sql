-- uses: usable_predictions, likely_ranges
SELECT model_key, band_no, count(*) AS n_predictions,
       count(*) FILTER (covered) / count(*) AS share_covered,
       count(*) FILTER (actual_rent < likely_low) / count(*) AS share_below,
       count(*) FILTER (actual_rent > likely_high) / count(*) AS share_above,
       avg((likely_high - likely_low) / predicted_rent) AS mean_width
FROM likely_ranges JOIN usable_predictions USING (prediction_id)
WHERE band_no IS NOT NULL
GROUP BY model_key, band_no
