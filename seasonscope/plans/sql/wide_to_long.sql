-- One row per non-NULL cell of the snapshot with the job's readings (DuckDB).
WITH cells AS (
    UNPIVOT deaths_wide ON COLUMNS(* EXCLUDE (freq, sex, unit, geo)) INTO NAME col VALUE cell
), labelled AS (
    SELECT freq, sex, unit, geo AS country, substr(col, 2, 4) || '-W' || substr(col, 7, 2) AS week, cell
    FROM cells
)
SELECT freq, sex, unit, country, week, cell,
       CASE WHEN regexp_full_match(cell, '[\x00-\x20\x7f]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]*)[\x00-\x20\x7f]*')
            THEN TRY_CAST(regexp_extract(cell, '^[\x00-\x20\x7f]*([+-]?)', 1) || '0'
                          || regexp_extract(cell, '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS INTEGER)
       END AS deaths,
       substr(week, 1, 4) AS year,
       CAST(substr(week, 7, 2) AS INTEGER) AS week_num,
       CAST(CAST(substr(week, 1, 4) || '-01-01' AS DATE) + 7 * (CAST(substr(week, 7, 2) AS INTEGER) - 1) AS DATE) AS date,
       month(CAST(substr(week, 1, 4) || '-01-01' AS DATE) + 7 * (CAST(substr(week, 7, 2) AS INTEGER) - 1)) AS month
FROM labelled
