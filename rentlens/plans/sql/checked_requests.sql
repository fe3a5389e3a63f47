-- uses: request_fields
WITH problems AS (
    SELECT origin, request_id,
           list_sort(coalesce(list(field_name || ':' || reason) FILTER (reason IS NOT NULL), [])) AS errors
    FROM request_fields
    GROUP BY origin, request_id
), homes AS (
    SELECT origin, request_id,
           max(choice) FILTER (field_name = 'city') AS city,
           max(given) FILTER (field_name = 'area_locality') AS area_locality,
           max(amount) FILTER (field_name = 'bhk') AS bhk,
           max(amount) FILTER (field_name = 'size_sqft') AS size_sqft,
           max(amount) FILTER (field_name = 'bathroom') AS bathroom,
           max(choice) FILTER (field_name = 'furnishing_status') AS furnishing_status,
           max(choice) FILTER (field_name = 'area_type') AS area_type,
           max(choice) FILTER (field_name = 'tenant_preferred') AS tenant_preferred,
           max(choice) FILTER (field_name = 'point_of_contact') AS point_of_contact
    FROM request_fields
    GROUP BY origin, request_id
    HAVING count(reason) = 0
)
SELECT * FROM problems LEFT JOIN homes USING (origin, request_id)
