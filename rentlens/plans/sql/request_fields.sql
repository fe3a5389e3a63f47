-- uses: publish_input_schema
WITH fields (field_no, field_name, label) AS (
    VALUES (1, 'city', 'City'), (2, 'area_locality', 'Area Locality'), (3, 'bhk', 'BHK'),
           (4, 'size_sqft', 'Size'), (5, 'bathroom', 'Bathroom'),
           (6, 'furnishing_status', 'Furnishing Status'), (7, 'area_type', 'Area Type'),
           (8, 'tenant_preferred', 'Tenant Preferred'), (9, 'point_of_contact', 'Point of Contact')
), objects AS (
    SELECT DISTINCT message_id, payload
    FROM request_payloads
    WHERE CASE WHEN json_valid(payload) AND NOT regexp_matches(payload, ',\s*}\s*$')
               THEN json_type(payload) = 'OBJECT' END
), members AS (
    SELECT message_id, member.key AS label, arg_max_null(member.value ->> '$', member.id) AS typed
    FROM objects, json_each(payload) AS member
    GROUP BY message_id, member.key
), typed AS (
    SELECT DISTINCT 'form' AS origin, request_id, field_name,
           [city, area_locality, bhk, size_sqft, bathroom, furnishing_status, area_type,
            tenant_preferred, point_of_contact][field_no] AS typed
    FROM estimate_requests, fields
    UNION ALL
    SELECT 'json', message_id, field_name, typed
    FROM (SELECT * FROM objects, fields) LEFT JOIN members USING (message_id, label)
), tidy AS (
    SELECT origin, request_id, field_name,
           nullif(regexp_replace(typed, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g'), '') AS given,
           replace(given, ',', '') AS digits,
           if(regexp_full_match(digits, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'),
              coalesce(try_cast(digits AS DOUBLE), 'Infinity'), NULL) AS amount
    FROM typed
), matched AS (
    SELECT tidy.*,
           (SELECT arg_min(choice, choice_rank) FROM publish_input_schema AS s
            WHERE s.field_name = tidy.field_name AND (given IS NULL OR lower(given) = lower(choice)))
               AS choice
    FROM tidy
)
SELECT *, CASE WHEN given IS NULL
                   THEN if(field_name IN ('city', 'bhk', 'size_sqft', 'bathroom'), 'required', NULL)
               WHEN field_name = 'area_locality' THEN NULL
               WHEN field_name NOT IN ('bhk', 'size_sqft', 'bathroom')
                   THEN if(choice IS NULL, 'unknown', NULL)
               WHEN regexp_full_match(lower(digits), '[+-]?(nan|inf|infinity)') OR isinf(amount)
                   THEN 'not_finite'
               WHEN amount IS NULL THEN 'not_number'
               WHEN field_name = 'size_sqft' THEN if(amount <= 0, 'too_small', NULL)
               WHEN amount <> floor(amount) THEN 'not_whole'
               WHEN amount < 1 THEN 'too_small' END AS reason
FROM matched
