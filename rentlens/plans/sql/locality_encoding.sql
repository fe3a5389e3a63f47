-- uses: listing_roles
WITH train AS (
    SELECT locality_key, ln(1 + rent) AS y FROM listing_roles WHERE seed = 42 AND role = 'train'
), overall AS (
    SELECT avg(y) AS overall_mean, var_pop(y) AS overall_variance FROM train
), localities AS (
    SELECT locality_key, count(*) AS n_train, avg(y) AS locality_mean, var_pop(y) AS own_variance
    FROM train
    WHERE locality_key IS NOT NULL
    GROUP BY locality_key
)
SELECT locality_key, n_train, locality_mean, overall_mean,
       coalesce(n_train * overall_variance / nullif(n_train * overall_variance + own_variance, 0), 0)
           AS weight,
       weight * locality_mean + (1 - weight) * overall_mean AS encoding
FROM localities, overall
