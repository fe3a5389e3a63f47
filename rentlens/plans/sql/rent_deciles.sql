-- uses: clean_listings
WITH sorted AS (
    SELECT list(rent ORDER BY rent) AS rents, count(*) - 1 AS top FROM clean_listings
), edges AS (
    SELECT DISTINCT rents[top * i // 10 + 1]
           + (rents[(top * i + 9) // 10 + 1] - rents[top * i // 10 + 1]) * (top * i % 10) / 10 AS edge
    FROM sorted, range(11) AS steps (i)
), bins AS (
    SELECT (row_number() OVER (ORDER BY edge) - 1)::INTEGER AS rent_bin, edge AS lower_edge,
           lead(edge, 1, edge) OVER (ORDER BY edge) AS upper_edge
    FROM edges
    QUALIFY rent_bin = 0 OR upper_edge > lower_edge
)
SELECT *, (SELECT count(*) FROM clean_listings
           WHERE (rent > lower_edge OR rent_bin = 0) AND rent <= upper_edge) AS n_listings
FROM bins
