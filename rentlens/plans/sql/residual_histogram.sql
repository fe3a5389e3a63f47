-- uses: usable_predictions
SELECT study_id, model_key, edge::INTEGER AS bin_start, (edge + 2500)::INTEGER AS bin_end,
       count(*) FILTER ((miss >= edge OR edge = -50000) AND (miss < edge + 2500 OR edge = 47500))
           AS n_predictions,
       edge IN (-50000, 47500) AS open_ended
FROM usable_predictions, range(-50000, 50000, 2500) AS edges (edge)
WHERE split_name = 'test'
GROUP BY study_id, model_key, edge
