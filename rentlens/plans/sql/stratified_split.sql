-- uses: clean_listings, rent_deciles
WITH placed AS (
    SELECT seed, listing_id, rent_bin,
           row_number() OVER (PARTITION BY seed, rent_bin
                              ORDER BY md5(seed || '|' || listing_id), listing_id) AS place,
           (15 * n_listings + 99) // 100 AS n_test,
           (1765 * (n_listings - n_test) + 9999) // 10000 AS n_val
    FROM clean_listings
    JOIN rent_deciles ON (rent > lower_edge OR rent_bin = 0) AND rent <= upper_edge,
         (VALUES (42), (43), (44)) AS seeds (seed)
)
SELECT seed, listing_id, rent_bin,
       CASE WHEN place <= n_test THEN 'test' WHEN place <= n_test + n_val THEN 'val' ELSE 'train' END
           AS split_name
FROM placed
