-- uses: checked_requests
SELECT message_id, coalesce(errors, ['payload:not_object']) AS errors,
       checked.* EXCLUDE (origin, request_id, errors)
FROM (SELECT DISTINCT message_id FROM request_payloads)
LEFT JOIN checked_requests AS checked ON origin = 'json' AND request_id = message_id
