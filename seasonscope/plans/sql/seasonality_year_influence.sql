-- Peak, trough and index of every country with each of its years left out (DuckDB).
WITH cells AS (
    UNPIVOT deaths_wide ON COLUMNS(* EXCLUDE (freq, sex, unit, geo)) INTO NAME col VALUE cell
), parsed AS (
    SELECT geo AS country, CAST(substr(col, 2, 4) AS INTEGER) AS year,
           CASE WHEN regexp_full_match(cell, '[\x00-\x20\x7f]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]*)[\x00-\x20\x7f]*')
                THEN TRY_CAST(regexp_extract(cell, '^[\x00-\x20\x7f]*([+-]?)', 1) || '0'
                              || regexp_extract(cell, '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS INTEGER)
           END AS deaths,
           month(CAST(substr(col, 2, 4) || '-01-01' AS DATE) + 7 * (CAST(substr(col, 7, 2) AS INTEGER) - 1)) AS month
    FROM cells
), years AS (
    SELECT DISTINCT country, year AS left_out FROM parsed WHERE deaths IS NOT NULL
    UNION ALL SELECT DISTINCT country, NULL FROM parsed WHERE deaths IS NOT NULL
), monthly AS (
    SELECT y.country, y.left_out, p.month, avg(p.deaths) AS value
    FROM years y JOIN parsed p ON p.country = y.country AND p.year IS DISTINCT FROM y.left_out
    WHERE p.deaths IS NOT NULL GROUP BY y.country, y.left_out, p.month
), seasons AS (
    SELECT country, left_out, CASE WHEN month IN (12, 1, 2) THEN 'Winter' WHEN month IN (3, 4, 5) THEN 'Spring'
                WHEN month IN (6, 7, 8) THEN 'Summer' ELSE 'Autumn' END AS season,
           min(CASE WHEN month = 12 THEN 0 ELSE month END) AS season_order, avg(value) AS value
    FROM monthly GROUP BY country, left_out, season
), results AS (
    SELECT country, left_out, first(season ORDER BY value DESC, season_order) AS max_season,
           first(season ORDER BY value, season_order) AS min_season, max(value) - min(value) AS seasonality_index
    FROM seasons GROUP BY country, left_out
)
SELECT y.country, y.left_out, r.max_season, r.min_season, r.seasonality_index, f.seasonality_index AS full_index,
       r.max_season <> f.max_season AS peak_changed
FROM years y
LEFT JOIN results r ON r.country = y.country AND r.left_out = y.left_out
LEFT JOIN results f ON f.country = y.country AND f.left_out IS NULL
WHERE y.left_out IS NOT NULL
