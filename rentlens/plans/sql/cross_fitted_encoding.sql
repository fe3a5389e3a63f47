-- uses: clean_listings, cv_folds
WITH train AS (
    SELECT listing_id, fold_no, locality_key, ln(1 + rent) AS y
    FROM cv_folds JOIN clean_listings USING (listing_id)
    WHERE seed = 42
), others AS (
    SELECT held AS fold_no, locality_key, y
    FROM train JOIN range(5) AS folds (held) ON train.fold_no <> held
), overall AS (
    SELECT fold_no, avg(y) AS overall_mean, var_pop(y) AS overall_variance FROM others GROUP BY ALL
), localities AS (
    SELECT fold_no, locality_key, count(*) AS n, avg(y) AS own_mean,
           count(*) * overall_variance / nullif(count(*) * overall_variance + var_pop(y), 0) AS weight
    FROM others JOIN overall USING (fold_no)
    GROUP BY fold_no, locality_key, overall_variance
)
SELECT listing_id, train.fold_no, coalesce(n, 0) AS n_other,
       coalesce(weight * own_mean + (1 - weight) * overall_mean, overall_mean) AS locality_target_enc
FROM train JOIN overall USING (fold_no) LEFT JOIN localities USING (fold_no, locality_key)
