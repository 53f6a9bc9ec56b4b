-- Number of cells of each kind per geo code, NULL cells included (DuckDB).
WITH cells AS (
    FROM deaths_wide UNPIVOT INCLUDE NULLS (cell FOR col IN (COLUMNS(* EXCLUDE (freq, sex, unit, geo))))
)
SELECT geo,
       CASE WHEN cell IS NULL THEN 'empty'
            WHEN trim(cell) <> cell THEN 'padded'
            WHEN regexp_full_match(cell, '[0-9]+') THEN 'number'
            WHEN regexp_full_match(cell, '[0-9]+ p') THEN 'provisional'
            WHEN regexp_full_match(cell, '[0-9]+ e') THEN 'estimated'
            WHEN regexp_full_match(cell, '[0-9]+\.[0-9]+') THEN 'fraction'
            WHEN cell = ':' THEN 'unavailable'
            WHEN cell = ': c' THEN 'confidential'
            ELSE 'other' END AS kind,
       count(*) AS cells
FROM cells
GROUP BY ALL
