-- uses: listing_roles
WITH counts AS (
    SELECT a.seed AS seed_a, b.seed AS seed_b, a.role AS role_a, b.role AS role_b, count(*) AS n
    FROM listing_roles AS a JOIN listing_roles AS b USING (listing_id)
    GROUP BY ALL
), cells AS (
    SELECT *
    FROM (VALUES (42, 43), (42, 44), (43, 44)) AS seeds (seed_a, seed_b),
         unnest(['train', 'val', 'test', 'dropped']) AS a (role_a),
         unnest(['train', 'val', 'test', 'dropped']) AS b (role_b)
)
SELECT seed_a, seed_b, role_a, role_b, coalesce(n, 0) AS n_listings,
       n_listings / sum(n) OVER (PARTITION BY seed_a, seed_b, role_a) AS share_of_a
FROM cells LEFT JOIN counts USING (seed_a, seed_b, role_a, role_b)
