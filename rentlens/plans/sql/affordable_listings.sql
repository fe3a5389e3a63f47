-- uses: households, valid_homes, clean_listings
WITH found AS (
    SELECT check_id, h.city, count(listing_id) AS n_suitable,
           count(*) FILTER (10 * (c.rent + other_costs::HUGEINT) <= 3 * income::HUGEINT) AS n_affordable,
           min({'smallness': -c.size_sqft, 'rent': c.rent, 'id': listing_id})
               FILTER (10 * (c.rent + other_costs::HUGEINT) <= 3 * income::HUGEINT) AS best
    FROM households
    JOIN valid_homes AS h USING (request_id)
    LEFT JOIN clean_listings AS c ON c.city = h.city AND c.bhk >= h.bhk
    WHERE income > 0
    GROUP BY check_id, h.city
)
SELECT * EXCLUDE (best), best.id AS best_listing_id, -best.smallness AS best_size_sqft,
       best.rent AS best_rent
FROM found
