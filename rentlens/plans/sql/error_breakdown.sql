-- uses: usable_predictions
WITH grouped AS (
    SELECT *, unnest(['Overall', 'City', 'Rent band']) AS group_name,
           unnest(['All test homes', coalesce(city, '(none)'),
                   CASE WHEN actual_rent < 10000 THEN 'under Rs 10k'
                        WHEN actual_rent < 20000 THEN 'Rs 10k–20k'
                        WHEN actual_rent < 40000 THEN 'Rs 20k–40k'
                        WHEN actual_rent < 100000 THEN 'Rs 40k–1L'
                        ELSE 'Rs 1L and above' END]) AS group_value
    FROM usable_predictions
    WHERE split_name = 'test'
)
SELECT study_id, model_key, group_name, group_value, count(*) AS n_predictions,
       avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse, 100 * median(relative_miss) AS mdape,
       100 * avg((relative_miss <= 0.2)::INTEGER) AS within_20_pct,
       group_name = 'City' AND row_number() OVER (PARTITION BY study_id, model_key, group_name
                                                  ORDER BY rmse DESC, group_value) <= 2 AS worst_city
FROM grouped
GROUP BY study_id, model_key, group_name, group_value
