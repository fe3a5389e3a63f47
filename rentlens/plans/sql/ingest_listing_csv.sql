WITH records AS (
    SELECT line_id, file_name, regexp_replace(raw_line, '^\x{FEFF}|\r$', '', 'g') || ',' AS line
    FROM listing_feed_lines
    WHERE NOT regexp_matches(line, '^([\s\v\x{85}\pZ]*,$|Posted On,|"Posted On",)')
), cut AS (
    SELECT *, regexp_extract_all(line, '("(?:[^"]|"")*"|[^",][^,]*|),', 1) AS raw,
           list_transform(raw, lambda x: nullif(if(x[1] = '"', replace(x[2:-2], '""', '"'), x), '')) AS f
    FROM records
), typed AS (
    SELECT *,
           if(regexp_full_match(f[1], '\d{4}-\d\d-\d\d'), try_cast(f[1] AS DATE), NULL) AS day,
           if(regexp_full_match(f[2], '[+-]?\d+'), try_cast(f[2] AS INTEGER), NULL) AS bedrooms,
           if(regexp_full_match(f[3], '[+-]?\d+'), try_cast(f[3] AS BIGINT), NULL) AS rupees,
           if(regexp_full_match(f[4], '[+-]?\d+(\.\d+)?'), try_cast(f[4] AS DOUBLE), NULL) AS sqft,
           if(regexp_full_match(f[11], '[+-]?\d+'), try_cast(f[11] AS INTEGER), NULL) AS baths,
           len(f) = 12 AND array_to_string(raw, ',') || ',' = line
               AND list_count([f[1], f[2], f[3], f[4], f[11]])
                   = list_count([year(day), bedrooms, rupees, sqft, baths]) AS ok
    FROM cut
), good AS (
    SELECT line_id, day AS posted_on, bedrooms AS bhk, rupees AS rent, sqft AS size_sqft,
           f[5] AS floor_text, f[6] AS area_type, f[7] AS area_locality, f[8] AS city,
           f[9] AS furnishing_status, f[10] AS tenant_preferred, baths AS bathroom,
           f[12] AS point_of_contact
    FROM typed
    WHERE ok
)
SELECT line_id, file_name, if(ok, 'ok', 'malformed') AS status, good.* EXCLUDE (line_id)
FROM typed LEFT JOIN good USING (line_id)
