-- Highest and lowest monthly mean per country and their gap, largest gap first (DuckDB).
WITH cells AS (
    UNPIVOT deaths_wide ON COLUMNS(* EXCLUDE (freq, sex, unit, geo)) INTO NAME col VALUE cell
), parsed AS (
    SELECT geo AS country,
           CASE WHEN regexp_full_match(cell, '[\x00-\x20\x7f]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]*)[\x00-\x20\x7f]*')
                THEN TRY_CAST(regexp_extract(cell, '^[\x00-\x20\x7f]*([+-]?)', 1) || '0'
                              || regexp_extract(cell, '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS INTEGER)
           END AS deaths,
           month(CAST(substr(col, 2, 4) || '-01-01' AS DATE) + 7 * (CAST(substr(col, 7, 2) AS INTEGER) - 1)) AS month
    FROM cells
), monthly AS (
    SELECT country, month, avg(deaths) AS avg_deaths FROM parsed GROUP BY country, month
)
SELECT country, max(avg_deaths) AS max_avg, min(avg_deaths) AS min_avg,
       max(avg_deaths) - min(avg_deaths) AS seasonality_index
FROM monthly
GROUP BY country
ORDER BY seasonality_index DESC NULLS LAST, country
