-- uses: tidy_listings
WITH spellings AS (
    SELECT city, area_locality, spelling, count(*) AS n
    FROM tidy_listings
    WHERE city IS NOT NULL AND area_locality IS NOT NULL
    GROUP BY ALL
), named AS (
    SELECT city, area_locality, first(spelling ORDER BY n DESC, spelling) AS common,
           sum(n)::BIGINT AS n_listings, count(*) AS n_spellings
    FROM spellings
    GROUP BY city, area_locality
)
SELECT city, area_locality,
       CASE WHEN regexp_matches(common, '[\p{Lu}\p{Lt}]') OR common = '' THEN common
            ELSE array_to_string(list_transform(range(1, length(common) + 1), lambda i:
                if(i > 1 AND regexp_matches(common[i - 1], '\p{Ll}'), common[i], upper(common[i]))), '')
       END AS display_name,
       n_listings, n_spellings,
       row_number() OVER (PARTITION BY city ORDER BY n_listings DESC, common) AS locality_rank
FROM named
