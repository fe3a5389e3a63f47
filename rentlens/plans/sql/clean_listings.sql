-- uses: tidy_listings, posting_groups, parse_floor_text
SELECT listing_id, posted_on, bhk, rent, size_sqft, floor_text, area_type, area_locality, city,
       furnishing_status, tenant_preferred, bathroom, point_of_contact, current_floor, total_floors,
       city || ' | ' || area_locality AS locality_key
FROM tidy_listings
JOIN posting_groups USING (listing_id)
JOIN parse_floor_text USING (listing_id)
