-- uses: clean_listings, stratified_split, far_out_filter
SELECT seed, if(kept = false, 'dropped', split_name) AS role, clean_listings.*
FROM stratified_split
JOIN clean_listings USING (listing_id)
LEFT JOIN far_out_filter USING (seed, listing_id)
