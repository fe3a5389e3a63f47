-- uses: prepare_training_data
WITH train AS (
    SELECT * FROM prepare_training_data WHERE split_name = 'train'
), amounts AS (
    SELECT unnest(['bhk', 'bathroom', 'log_size', 'log_bhk', 'log_bath', 'locality_target_enc'])
               AS feature,
           unnest([1, 2, 3, 4, 5, 99]) AS block,
           unnest([bhk, bathroom, log_size, log_bhk, log_bath, locality_target_enc]) AS amount
    FROM train
    UNION ALL
    SELECT feature, 6, if(size_feature = feature, log_size, 0)
    FROM train, (SELECT DISTINCT size_feature AS feature FROM train WHERE size_feature IS NOT NULL)
    UNION ALL
    SELECT feature, block, list_contains(indicators, feature)::INTEGER
    FROM train, (SELECT DISTINCT feature, 10 * field_no + (n_train < 10)::INTEGER AS block
                 FROM one_hot_levels JOIN category_values USING (field_name, level_name)
                 WHERE feature IS NOT NULL)
)
SELECT feature, row_number() OVER (ORDER BY block, feature)::INTEGER AS feature_no,
       trim(regexp_replace(feature, '[^A-Za-z0-9_]+', '_', 'g'), '_') AS column_name,
       count(*) OVER (PARTITION BY column_name) > 1 AS name_clash, avg(amount) AS mean_value,
       if(min(amount) = max(amount), 1, stddev_pop(amount)) AS std_value
FROM amounts
GROUP BY feature, block
