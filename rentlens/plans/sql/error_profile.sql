-- uses: usable_predictions
WITH tests AS (
    SELECT *, actual_rent / predicted_rent AS ratio FROM usable_predictions WHERE split_name = 'test'
), sorted AS (
    SELECT study_id, model_key, list(predicted_rent ORDER BY predicted_rent) AS p, count(*) - 1 AS top
    FROM tests
    GROUP BY study_id, model_key
), models AS (
    SELECT study_id, model_key,
           list_transform([1, 2, 3, 4], lambda i: p[top * i // 5 + 1]
               + (p[(top * i + 4) // 5 + 1] - p[top * i // 5 + 1]) * (top * i % 5) / 5) AS edges
    FROM sorted
), banded AS (
    SELECT *, len(list_filter(edges, lambda edge: edge <= predicted_rent)) = band AS inside
    FROM tests JOIN models USING (study_id, model_key), range(5) AS bands (band)
)
SELECT study_id, model_key, band::INTEGER AS band_no, any_value(edges[band]) AS band_low,
       any_value(edges[band + 1]) AS band_high, count(*) FILTER (inside) AS n_predictions,
       n_predictions < 30 AS pooled,
       if(pooled, quantile_cont(ratio, 0.1), quantile_cont(ratio, 0.1) FILTER (inside)) AS ratio_low,
       if(pooled, quantile_cont(ratio, 0.9), quantile_cont(ratio, 0.9) FILTER (inside)) AS ratio_high
FROM banded
GROUP BY study_id, model_key, band
