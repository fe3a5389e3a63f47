-- uses: listing_roles
WITH learned AS (
    SELECT quantile_cont(ln(1 + size_sqft), 0.25) AS q1, quantile_cont(ln(1 + size_sqft), 0.75) AS q3,
           list(DISTINCT city) AS cities
    FROM listing_roles
    WHERE seed = 42 AND role = 'train'
)
SELECT listing_id, exp(q1 - 1.5 * (q3 - q1)) - 1 AS size_fence,
       greatest(size_sqft, size_fence) AS clipped_size, ln(1 + clipped_size) AS log_size,
       ln(1 + bhk) AS log_bhk, ln(1 + bathroom) AS log_bath,
       if(list_contains(cities, city), 'logsize_x_' || city, NULL) AS size_feature
FROM listing_roles, learned
WHERE seed = 42 AND role <> 'dropped'
