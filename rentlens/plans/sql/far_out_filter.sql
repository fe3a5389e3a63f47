-- uses: clean_listings, stratified_split
WITH train AS (
    SELECT seed, listing_id, rent / size_sqft AS rate
    FROM stratified_split JOIN clean_listings USING (listing_id)
    WHERE split_name = 'train'
), quartiles AS (
    SELECT seed, quantile_cont(ln(rate), 0.25) AS q1, quantile_cont(ln(rate), 0.75) AS q3
    FROM train
    GROUP BY seed
)
SELECT seed, listing_id, rate, exp(q1 - 3 * (q3 - q1)) AS rate_lower,
       exp(q3 + 3 * (q3 - q1)) AS rate_upper,
       ln(rate) BETWEEN q1 - 3 * (q3 - q1) AND q3 + 3 * (q3 - q1) AS kept
FROM train JOIN quartiles USING (seed)
