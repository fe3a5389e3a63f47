-- uses: valid_homes, locality_rate_table, rule_test_predictions
WITH per_seed AS (
    SELECT request_id, size_sqft, seed, size_sqft * arg_min(median_rate, preference) AS rent
    FROM (SELECT *, unnest([1, 2, 3]) AS preference,
                 unnest(['locality', 'city', 'overall']) AS rate_level,
                 unnest([city || ' | ' || locality, city, '*']) AS rate_key
          FROM valid_homes)
    JOIN locality_rate_table USING (rate_level, rate_key)
    GROUP BY request_id, size_sqft, seed
), priced AS (
    SELECT request_id, max(rent) FILTER (seed = 42) AS rent_42, max(rent) FILTER (seed = 43) AS rent_43,
           max(rent) FILTER (seed = 44) AS rent_44,
           round((rent_42 + rent_43 + rent_44) / 3, 6) AS rent_estimate,
           min(rent) AS seed_low, max(rent) AS seed_high, rent_estimate / size_sqft AS rent_per_sqft
    FROM per_seed
    GROUP BY request_id, size_sqft
), tests AS (
    SELECT round(predicted_rent, 6) AS guess, actual_rent / guess AS ratio FROM rule_test_predictions
), cuts AS (
    SELECT list_transform([1, 2, 3, 4], lambda i: p[top * i // 5 + 1]
               + (p[(top * i + 4) // 5 + 1] - p[top * i // 5 + 1]) * (top * i % 5) / 5) AS edges
    FROM (SELECT list(guess ORDER BY guess) AS p, count(*) - 1 AS top FROM tests)
), bands AS (
    SELECT band::INTEGER AS band_no,
           if(count(*) FILTER (own = band) < 30, quantile_cont(ratio, [0.1, 0.9]),
              quantile_cont(ratio, [0.1, 0.9]) FILTER (own = band)) AS ratios
    FROM (SELECT ratio, len(list_filter(edges, lambda edge: edge <= guess)) AS own FROM tests, cuts),
         range(5) AS numbers (band)
    GROUP BY band
)
SELECT priced.*, band_no, rent_estimate * ratios[1] AS likely_low,
       rent_estimate * ratios[2] AS likely_high
FROM priced, cuts, bands
WHERE band_no = len(list_filter(edges, lambda edge: edge <= rent_estimate))
