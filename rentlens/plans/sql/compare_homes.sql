-- uses: estimate_rents_by_rule
SELECT pair_id, a.rent_estimate AS rent_a, b.rent_estimate AS rent_b, a.rent_per_sqft AS rate_a,
       b.rent_per_sqft AS rate_b, round(rent_b - rent_a, 6) AS gap,
       if(gap IS NULL, NULL, greatest(rent_a, rent_b) / least(rent_a, rent_b)) AS ratio,
       CASE WHEN gap IS NULL THEN 'unavailable' WHEN round(abs(gap) / rent_a, 9) < 0.03 THEN 'same'
            WHEN round(ratio, 9) >= 1.95 THEN 'times' ELSE 'percent' END AS verdict,
       if(verdict IN ('times', 'percent'), if(rent_a > rent_b, 'A', 'B'), NULL) AS dearer
FROM home_pairs
LEFT JOIN estimate_rents_by_rule AS a ON a.request_id = request_a
LEFT JOIN estimate_rents_by_rule AS b ON b.request_id = request_b
