-- uses: valid_homes, request_warnings, estimate_rents_by_rule, market_medians
SELECT request_id, v.errors, if(len(v.errors) = 0, 'ok', 'invalid') AS status, warnings, rent_estimate,
       likely_low, likely_high, town.median_rate AS city_rate, near.median_rate AS locality_rate
FROM validate_requests AS v
LEFT JOIN valid_homes AS h USING (request_id)
LEFT JOIN request_warnings USING (request_id)
LEFT JOIN estimate_rents_by_rule USING (request_id)
LEFT JOIN market_medians AS town ON town.city = h.city AND town.area_locality = '*'
LEFT JOIN market_medians AS near ON near.city = h.city AND near.area_locality = h.locality
