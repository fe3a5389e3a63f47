-- uses: listing_roles
SELECT seed, rate_level, rate_key, count(*) AS n_train, median(rent / size_sqft) AS median_rate
FROM (SELECT *, unnest(['overall', 'city', 'locality']) AS rate_level,
             unnest(['*', city, locality_key]) AS rate_key
      FROM listing_roles)
WHERE role = 'train' AND rate_key IS NOT NULL
GROUP BY seed, rate_level, rate_key
HAVING rate_level <> 'locality' OR count(*) >= 3
