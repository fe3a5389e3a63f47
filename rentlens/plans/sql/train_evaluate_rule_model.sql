-- uses: baseline_scores
SELECT * EXCLUDE (model_key, constant_rent)
FROM baseline_scores
WHERE model_key = 'baseline_locality_size'
