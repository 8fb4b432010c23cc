WITH numbers AS MATERIALIZED (FROM $monthly_beer_numbers),
paired AS (
    SELECT a.col AS col_a, b.col AS col_b, a.x AS x, b.x AS y, a.sort_key AS kx, b.sort_key AS ky
    FROM numbers a JOIN numbers b USING (id)
    WHERE a.col < b.col
)
SELECT * FROM $pair_correlations
