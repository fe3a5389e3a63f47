-- uses: households
SELECT check_id, rent, rent + other_costs AS housing, housing / 0.3 AS income_needed,
       housing / 0.4 AS heavy_below, housing / income AS housing_share,
       round(income - housing, 6) AS left_over, round(0.3::DOUBLE * income - other_costs, 6) AS max_rent,
       CASE WHEN income IS NULL THEN 'no_income' WHEN round(housing_share, 9) <= 0.3 THEN 'ok'
            WHEN round(housing_share, 9) <= 0.4 THEN 'stretched' ELSE 'heavy' END AS burden
FROM households
WHERE rent IS NOT NULL
