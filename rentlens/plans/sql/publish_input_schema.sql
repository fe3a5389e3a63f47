-- uses: clean_listings
WITH choices AS (
    UNPIVOT (SELECT city, furnishing_status, area_type, tenant_preferred, point_of_contact
             FROM clean_listings)
    ON COLUMNS(*) INTO NAME field_name VALUE choice
), numbers AS (
    UNPIVOT (SELECT bhk::DOUBLE AS bhk, bathroom::DOUBLE AS bathroom, size_sqft FROM clean_listings)
    ON COLUMNS(*) INTO NAME field_name VALUE amount
)
SELECT field_name,
       row_number() OVER (PARTITION BY field_name ORDER BY count(*) DESC, choice)::INTEGER
           AS choice_rank,
       choice, count(*) AS n_listings,
       NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value, NULL::DOUBLE AS median_value
FROM choices
GROUP BY field_name, choice
UNION ALL
SELECT field_name, 0, NULL, count(*), min(amount), max(amount),
       if(field_name = 'size_sqft', median(amount), floor(median(amount)))
FROM numbers
GROUP BY field_name
