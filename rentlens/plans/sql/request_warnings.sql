-- uses: valid_homes, request_fields, locality_directory
WITH codes AS (
    SELECT request_id,
           CASE WHEN given IS NULL THEN field_name || if(choice IS NULL, ':missing', ':defaulted')
                WHEN amount NOT BETWEEN min_value AND max_value THEN field_name || ':out_of_range'
           END AS code
    FROM request_fields
    LEFT JOIN (SELECT field_name, min_value, max_value FROM publish_input_schema WHERE choice_rank = 0)
        USING (field_name)
    WHERE origin = 'form'
    UNION ALL
    SELECT request_id,
           unnest([if(size_sqft / bhk < 100, 'size_sqft:cramped', NULL),
                   if(bathroom > bhk + 2, 'bathroom:many', NULL),
                   if(locality IS NOT NULL AND d.city IS NULL, 'area_locality:unknown', NULL)])
    FROM valid_homes AS h
    LEFT JOIN locality_directory AS d ON d.city = h.city AND d.area_locality = h.locality
)
SELECT request_id, list_sort(list_distinct(list(code))) AS warnings
FROM valid_homes JOIN codes USING (request_id)
GROUP BY request_id
