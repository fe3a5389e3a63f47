-- uses: listing_roles, locality_rate_table
WITH priced AS (
    SELECT seed, listing_id, city, rate_level, rent AS actual_rent,
           median_rate * size_sqft AS predicted_rent
    FROM (SELECT *, unnest([1, 2, 3]) AS preference,
                 unnest(['locality', 'city', 'overall']) AS rate_level,
                 unnest([locality_key, city, '*']) AS rate_key
          FROM listing_roles WHERE role = 'test')
    JOIN locality_rate_table USING (seed, rate_level, rate_key)
    QUALIFY row_number() OVER (PARTITION BY seed, listing_id ORDER BY preference) = 1
)
SELECT *, round(actual_rent - predicted_rent, 6) AS residual,
       0.9 * min(least(actual_rent, predicted_rent)) OVER () AS axis_low,
       1.1 * max(greatest(actual_rent, predicted_rent)) OVER () AS axis_high
FROM priced
