-- uses: clean_listings
SELECT city, '*' AS area_locality, count(*) AS n_listings, median(rent::DOUBLE) AS median_rent,
       median(rent / size_sqft) AS median_rate
FROM clean_listings
WHERE city IS NOT NULL
GROUP BY city
UNION ALL
SELECT city, area_locality, count(*), median(rent::DOUBLE), median(rent / size_sqft)
FROM clean_listings
WHERE locality_key IS NOT NULL
GROUP BY city, area_locality
HAVING count(*) >= 3
