-- uses: baseline_scores
SELECT * FROM baseline_scores WHERE model_key <> 'baseline_locality_size'
