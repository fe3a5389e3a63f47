-- uses: estimate_rents_by_rule
WITH latest AS (
    SELECT DISTINCT check_id, request_id, rent_source, own_rent
    FROM budget_checks AS c
    ASOF LEFT JOIN (SELECT session_id, requested_at, max(request_id) AS request_id
                    FROM estimate_requests GROUP BY ALL) AS r
        ON r.session_id = c.session_id AND requested_at <= checked_at
)
SELECT check_id, request_id,
       CASE WHEN rent_estimate IS NOT NULL AND rent_source IS DISTINCT FROM 'own' THEN 'estimate'
            WHEN own_rent > 0 THEN 'own' ELSE 'none' END AS basis,
       CASE basis WHEN 'estimate' THEN rent_estimate WHEN 'own' THEN own_rent END AS rent
FROM latest LEFT JOIN estimate_rents_by_rule USING (request_id)
