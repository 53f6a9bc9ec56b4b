-- Series stored in more than one row, with the number of week columns where the copies differ (DuckDB).
WITH keyed AS (
    SELECT *, count(*) OVER (PARTITION BY freq, sex, unit, geo) AS copies FROM deaths_wide
), cells AS (
    FROM (SELECT * FROM keyed WHERE copies >= 2)
    UNPIVOT INCLUDE NULLS (cell FOR col IN (COLUMNS(* EXCLUDE (freq, sex, unit, geo, copies))))
), per_week AS (
    SELECT freq, sex, unit, geo, copies, col,
           count(DISTINCT coalesce(cell, chr(0) || 'NULL')) > 1 AS differs
    FROM cells GROUP BY ALL
)
SELECT freq, sex, unit, geo, copies, CAST(sum(CASE WHEN differs THEN 1 ELSE 0 END) AS INTEGER) AS differing_weeks,
       sum(CASE WHEN differs THEN 1 ELSE 0 END) = 0 AS identical
FROM per_week GROUP BY freq, sex, unit, geo, copies
