-- Monthly means with each week dated by its ISO Monday; weeks that do not exist are dropped (DuckDB).
WITH cells AS (
    UNPIVOT deaths_wide ON COLUMNS(* EXCLUDE (freq, sex, unit, geo)) INTO NAME col VALUE cell
), parsed AS (
    SELECT geo AS country,
           CASE WHEN regexp_full_match(cell, '[\x00-\x20\x7f]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]*)[\x00-\x20\x7f]*')
                THEN TRY_CAST(regexp_extract(cell, '^[\x00-\x20\x7f]*([+-]?)', 1) || '0'
                              || regexp_extract(cell, '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS INTEGER)
           END AS deaths,
           CAST(substr(col, 2, 4) AS INTEGER) AS y,
           CAST(substr(col, 7, 2) AS INTEGER) AS w
    FROM cells
), dated AS (
    SELECT country, deaths,
           month(make_date(y, 1, 4) - CAST(isodow(make_date(y, 1, 4)) - 1 AS INTEGER) + 7 * (w - 1)) AS month
    FROM parsed
    WHERE w BETWEEN 1 AND CAST(strftime(make_date(y, 12, 28), '%V') AS INTEGER)
)
SELECT country, month, avg(deaths) AS avg_deaths
FROM dated
GROUP BY country, month
