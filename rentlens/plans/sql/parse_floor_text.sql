-- uses: tidy_listings
WITH sides AS (
    SELECT listing_id, strpos(floor_text, ' out of ') AS cut,
           CASE WHEN cut > 0 THEN left(floor_text, cut - 1) ELSE floor_text END AS before,
           CASE WHEN cut > 0 THEN substr(floor_text, cut + 8) END AS behind
    FROM tidy_listings
), numbers AS (
    SELECT listing_id,
           CASE WHEN before = 'Ground' THEN 0
                WHEN before = 'Upper Basement' THEN -1
                WHEN before = 'Lower Basement' THEN -2
                WHEN regexp_full_match(before, ' *[+-]?[0-9]+(\.[0-9]+)? *') THEN before::DOUBLE
           END AS storey,
           CASE WHEN regexp_full_match(behind, ' *[+-]?[0-9]+(\.[0-9]+)? *') THEN behind::DOUBLE
           END AS height
    FROM sides
)
SELECT listing_id, storey AS current_floor, if(storey > height, storey, height) AS total_floors,
       coalesce(storey > height, false) AS total_raised
FROM numbers
