-- uses: checked_requests
SELECT * EXCLUDE (origin) FROM checked_requests WHERE origin = 'form'
