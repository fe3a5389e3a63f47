-- uses: tidy_listings
SELECT min(listing_id) AS listing_id, max(listing_id) AS last_listing_id, count(*) AS n_postings,
       count(DISTINCT posted_on) AS n_dates, min(posted_on) AS first_posted,
       max(posted_on) AS last_posted
FROM tidy_listings
WHERE is_plausible
GROUP BY bhk, rent, size_sqft, floor_text, area_type, area_locality, city, furnishing_status,
         tenant_preferred, bathroom, point_of_contact
