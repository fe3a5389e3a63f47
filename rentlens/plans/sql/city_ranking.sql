-- uses: market_medians
SELECT city, row_number() OVER (ORDER BY median_rate DESC, city)::INTEGER AS city_rank, n_listings,
       median_rate, median_rate * 850 AS rent_at_size,
       max(median_rate) OVER () / min(median_rate) OVER () AS top_to_bottom
FROM market_medians
WHERE area_locality = '*'
