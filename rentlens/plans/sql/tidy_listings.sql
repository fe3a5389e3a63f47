SELECT listing_id, posted_on, bhk, rent, size_sqft, bathroom,
       regexp_replace(
           COLUMNS(['floor_text', 'area_type', 'city', 'furnishing_status', 'tenant_preferred',
                    'point_of_contact']),
           '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') AS "\0",
       trim(regexp_replace(lower(area_locality), '[^a-z0-9]+', ' ', 'g')) AS area_locality,
       regexp_replace(listings.area_locality, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') AS spelling,
       coalesce(rent > 0 AND isfinite(size_sqft) AND size_sqft > 0 AND bhk >= 1 AND bathroom >= 1,
                false) AS is_valid,
       is_valid AND rent / size_sqft <= 500 AS is_plausible
FROM listings
