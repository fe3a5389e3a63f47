-- uses: category_values
WITH levels AS (
    SELECT field_name, level_name, count(*) FILTER (role = 'train') AS n_train,
           count(*) FILTER (role <> 'train') AS n_held_out
    FROM category_values
    WHERE level_name IS NOT NULL
    GROUP BY field_name, level_name
)
SELECT *, CASE WHEN n_train >= 10 THEN field_name || '=' || level_name
               WHEN bool_or(n_train BETWEEN 1 AND 9) OVER (PARTITION BY field_name)
                   THEN field_name || '_infrequent' END AS feature
FROM levels
