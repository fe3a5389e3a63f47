-- uses: households, estimate_rents_by_rule
WITH tried AS (
    SELECT check_id, income, other_costs,
           unnest(if(basis = 'own', ['This rent'], ['Likely low', 'Estimate', 'Likely high'])) AS rent_name,
           unnest(if(basis = 'own', [rent], [seed_low, rent_estimate, seed_high])) AS amount
    FROM households LEFT JOIN estimate_rents_by_rule USING (request_id)
    WHERE income > 0 AND basis <> 'none'
)
SELECT check_id, rent_name, amount AS rent, (amount + other_costs) / income AS housing_share,
       round(housing_share, 9) <= 0.3 AS fits
FROM tried
