-- uses: far_out_filter
SELECT seed, listing_id,
       ((row_number() OVER (PARTITION BY seed
                            ORDER BY md5(seed || '|fold|' || listing_id), listing_id) - 1) % 5)::INTEGER
           AS fold_no
FROM far_out_filter
WHERE kept
