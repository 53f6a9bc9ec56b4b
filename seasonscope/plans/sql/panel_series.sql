-- Chart points per panel, series and date; the greatest (country, sex, count) cell wins (DuckDB).
WITH cells AS (
    UNPIVOT deaths_wide ON COLUMNS(* EXCLUDE (freq, sex, unit, geo)) INTO NAME col VALUE cell
), parsed AS (
    SELECT geo AS country, sex,
           CASE WHEN regexp_full_match(cell, '[\x00-\x20\x7f]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]*)[\x00-\x20\x7f]*')
                THEN TRY_CAST(regexp_extract(cell, '^[\x00-\x20\x7f]*([+-]?)', 1) || '0'
                              || regexp_extract(cell, '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS INTEGER)
           END AS deaths,
           CAST(CAST(substr(col, 2, 4) || '-01-01' AS DATE) + 7 * (CAST(substr(col, 7, 2) AS INTEGER) - 1) AS DATE) AS date
    FROM cells
), routed AS (
    SELECT CASE WHEN upper(country) IN ('EU', 'EU27_2020') THEN 'EU'
                WHEN upper(country) IN ('PL', 'FR', 'DE') THEN upper(country) ELSE 'rest' END AS panel,
           country, sex, deaths, date
    FROM parsed WHERE deaths IS NOT NULL AND date IS NOT NULL
), points AS (
    SELECT panel, CASE WHEN panel = 'rest' THEN country ELSE panel END AS series, date, deaths,
           row_number() OVER (PARTITION BY panel, CASE WHEN panel = 'rest' THEN country ELSE panel END, date
                              ORDER BY country DESC, sex DESC, deaths DESC) AS rn
    FROM routed
)
SELECT panel, series, date, deaths FROM points WHERE rn = 1 ORDER BY panel, series, date
