-- uses: listing_roles, cv_folds
WITH fits AS (
    SELECT seed, held, if(fold_no = held, 'cv', role) AS part, city, locality_key, rent, size_sqft,
           if(part = 'train', rent::DOUBLE, NULL) AS seen, seen / size_sqft AS seen_rate
    FROM listing_roles LEFT JOIN cv_folds USING (seed, listing_id), range(-1, 5) AS folds (held)
    WHERE role = 'train' OR held = -1 AND role <> 'dropped'
), learned AS (
    SELECT *, avg(seen) OVER whole AS mean_rent, median(seen) OVER whole AS median_rent,
           CASE WHEN locality_key IS NOT NULL AND count(seen) OVER near >= 3
                    THEN median(seen_rate) OVER near
                WHEN city IS NOT NULL AND count(seen) OVER town > 0 THEN median(seen_rate) OVER town
                ELSE median(seen_rate) OVER whole END AS rate
    FROM fits
    WINDOW whole AS (PARTITION BY seed, held), town AS (PARTITION BY seed, held, city),
           near AS (PARTITION BY seed, held, locality_key)
), predicted AS (
    SELECT seed, held, part, rent,
           unnest(['baseline_mean', 'baseline_median', 'baseline_locality_size']) AS model_key,
           unnest([mean_rent, median_rent, rate * size_sqft]) AS guess
    FROM learned
    WHERE held = -1 OR part = 'cv'
), parts AS (
    SELECT model_key, seed, part, min(guess) AS least_guess, sqrt(avg(pow(rent - guess, 2))) AS rmse,
           1 - avg(pow(rent - guess, 2)) / nullif(var_pop(rent), 0) AS r2,
           avg(abs(rent - guess)) AS mae, 100 * median(abs(rent - guess) / rent) AS mdape
    FROM predicted
    GROUP BY model_key, seed, held, part
)
SELECT model_key, seed, min(least_guess) FILTER (part = 'train') AS constant_rent,
       min(rmse) FILTER (part = 'train') AS train_rmse, avg(rmse) FILTER (part = 'cv') AS cv_rmse,
       min(rmse) FILTER (part = 'val') AS val_rmse, min(rmse) FILTER (part = 'test') AS test_rmse,
       min(r2) FILTER (part = 'test') AS test_r2, min(mae) FILTER (part = 'test') AS test_mae,
       min(mdape) FILTER (part = 'test') AS test_mdape
FROM parts
GROUP BY model_key, seed
