-- uses: budget_rents
SELECT DISTINCT budget_rents.*, if(income > 0, income, NULL) AS income,
       coalesce(other_costs, 0) AS other_costs
FROM budget_rents JOIN budget_checks USING (check_id)
