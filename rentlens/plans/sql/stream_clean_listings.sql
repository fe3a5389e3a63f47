-- uses: clean_listings, posting_groups
SELECT clean_listings.*, n_postings FROM clean_listings JOIN posting_groups USING (listing_id)
