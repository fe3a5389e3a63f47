-- uses: table_profile, posting_groups
WITH different AS (
    SELECT DISTINCT * EXCLUDE (listing_id) REPLACE (if(isnan(size_sqft), NULL, size_sqft) AS size_sqft)
    FROM listings
)
SELECT count(*) AS n_rows,
       (SELECT sum(n_missing)::BIGINT FROM table_profile) AS n_missing,
       count(*) - (SELECT count(*) FROM different) AS n_duplicates,
       (SELECT count(*) FROM posting_groups) AS n_clean,
       median(rent::DOUBLE) AS rent_median, avg(rent) AS rent_mean, max(rent) AS rent_max,
       skewness(rent) AS rent_skew,
       skewness(CASE WHEN rent >= 0 THEN ln(1 + rent) END) AS log_rent_skew
FROM listings
