-- uses: households
SELECT check_id, portion, amount, amount / income AS income_share
FROM (SELECT *, unnest(['Rent', 'Other housing costs', 'Left over']) AS portion,
             unnest([rent, other_costs, round(income - rent - other_costs, 6)]) AS amount
      FROM households
      WHERE income > 0 AND rent IS NOT NULL)
WHERE amount > 0
