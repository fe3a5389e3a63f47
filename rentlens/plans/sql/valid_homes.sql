-- uses: validate_requests
SELECT *, trim(regexp_replace(lower(area_locality), '[^a-z0-9]+', ' ', 'g')) AS locality
FROM validate_requests
WHERE len(errors) = 0
