-- uses: listing_roles, numeric_features, one_hot_levels, locality_encoding, cross_fitted_encoding
WITH pooled AS (
    SELECT DISTINCT field_name, feature AS fallback FROM one_hot_levels WHERE n_train BETWEEN 1 AND 9
), indicated AS (
    SELECT listing_id,
           list_filter(list(coalesce(feature, fallback) ORDER BY field_no), lambda x: x IS NOT NULL)
               AS indicators
    FROM category_values
    LEFT JOIN one_hot_levels USING (field_name, level_name)
    LEFT JOIN pooled USING (field_name)
    GROUP BY listing_id
)
SELECT listing_id, role AS split_name, rent, bhk, bathroom, log_size, log_bhk, log_bath, size_feature,
       indicators,
       coalesce(crossed.locality_target_enc, encoding,
                (SELECT any_value(overall_mean) FROM locality_encoding)) AS locality_target_enc
FROM listing_roles
JOIN numeric_features USING (listing_id)
JOIN indicated USING (listing_id)
LEFT JOIN cross_fitted_encoding AS crossed USING (listing_id)
LEFT JOIN locality_encoding USING (locality_key)
WHERE seed = 42
