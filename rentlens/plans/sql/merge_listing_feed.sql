-- uses: ingest_listing_csv, clean_listings
WITH tidy AS (
    SELECT line_id, bhk, rent, size_sqft, bathroom,
           regexp_replace(
               COLUMNS(['floor_text', 'area_type', 'city', 'furnishing_status', 'tenant_preferred',
                        'point_of_contact']),
               '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') AS "\0",
           trim(regexp_replace(lower(area_locality), '[^a-z0-9]+', ' ', 'g')) AS area_locality
    FROM ingest_listing_csv
    WHERE status = 'ok'
), together AS (
    SELECT *, min(listing_id) OVER home AS known_id, min(line_id) OVER home AS first_id
    FROM (SELECT * FROM tidy UNION ALL BY NAME SELECT * FROM clean_listings)
    WINDOW home AS (PARTITION BY bhk, rent, size_sqft, floor_text, area_type, area_locality, city,
                                 furnishing_status, tenant_preferred, bathroom, point_of_contact)
)
SELECT line_id,
       CASE WHEN NOT coalesce(rent > 0 AND size_sqft > 0 AND bhk >= 1 AND bathroom >= 1, false)
                THEN 'invalid'
            WHEN rent / size_sqft > 500 THEN 'implausible'
            WHEN known_id IS NOT NULL THEN 'known'
            WHEN first_id < line_id THEN 'repeat'
            ELSE 'inserted' END AS outcome,
       known_id AS listing_id,
       if(outcome IN ('repeat', 'inserted'), first_id, NULL) AS first_line_id
FROM together
WHERE line_id IS NOT NULL
