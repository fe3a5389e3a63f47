-- uses: clean_listings, market_medians
SELECT listing_id, if(m.area_locality = '*', 'city', 'locality') AS basis, n_listings, median_rate,
       rent / size_sqft AS rate, median_rate * size_sqft AS rent_at_median,
       round(rate / median_rate - 1, 9) AS gap,
       CASE WHEN abs(gap) < 0.05 THEN 'same' WHEN gap > 0 THEN 'above' ELSE 'below' END AS verdict
FROM (SELECT *, unnest(['*', area_locality]) AS place FROM clean_listings) AS c
JOIN market_medians AS m ON m.city = c.city AND m.area_locality = c.place
QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY m.area_locality = '*') = 1
