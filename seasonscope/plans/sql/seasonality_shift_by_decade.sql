-- Seasonality of every country in three periods of years (DuckDB).
WITH cells AS (
    UNPIVOT deaths_wide ON COLUMNS(* EXCLUDE (freq, sex, unit, geo)) INTO NAME col VALUE cell
), parsed AS (
    SELECT geo AS country,
           CASE WHEN substr(col, 2, 4) BETWEEN '2000' AND '2009' THEN '2000-2009'
                WHEN substr(col, 2, 4) BETWEEN '2010' AND '2019' THEN '2010-2019'
                WHEN substr(col, 2, 4) BETWEEN '2020' AND '2024' THEN '2020-2024' END AS period,
           CASE WHEN regexp_full_match(cell, '[\x00-\x20\x7f]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]*)[\x00-\x20\x7f]*')
                THEN TRY_CAST(regexp_extract(cell, '^[\x00-\x20\x7f]*([+-]?)', 1) || '0'
                              || regexp_extract(cell, '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS INTEGER)
           END AS deaths,
           month(CAST(substr(col, 2, 4) || '-01-01' AS DATE) + 7 * (CAST(substr(col, 7, 2) AS INTEGER) - 1)) AS month
    FROM cells
), monthly AS (
    SELECT country, period, month, avg(deaths) AS avg_deaths FROM parsed GROUP BY country, period, month
), seasons AS (
    SELECT country, period,
           CASE WHEN month IN (12, 1, 2) THEN 'Winter' WHEN month IN (3, 4, 5) THEN 'Spring'
                WHEN month IN (6, 7, 8) THEN 'Summer' WHEN month IN (9, 10, 11) THEN 'Autumn' END AS season,
           CASE WHEN month IN (12, 1, 2) THEN 1 WHEN month IN (3, 4, 5) THEN 2
                WHEN month IN (6, 7, 8) THEN 3 WHEN month IN (9, 10, 11) THEN 4 END AS season_order,
           avg_deaths
    FROM monthly
), season_values AS (
    SELECT country, period, season, season_order, avg(avg_deaths) AS value
    FROM seasons WHERE season IS NOT NULL GROUP BY country, period, season, season_order
), ranked AS (
    SELECT country, period, season, value,
           row_number() OVER (PARTITION BY country, period ORDER BY value DESC, season_order) AS hi,
           row_number() OVER (PARTITION BY country, period ORDER BY value ASC, season_order) AS lo
    FROM season_values WHERE value IS NOT NULL
), series AS (
    SELECT DISTINCT country, period FROM monthly WHERE period IS NOT NULL
)
SELECT c.country, c.period,
       p.season AS max_season, p.value AS max_value,
       t.season AS min_season, t.value AS min_value,
       p.value - t.value AS seasonality_index,
       w.value / nullif(s.value, 0) AS winter_ratio
FROM series c
LEFT JOIN ranked p ON p.country = c.country AND p.period = c.period AND p.hi = 1
LEFT JOIN ranked t ON t.country = c.country AND t.period = c.period AND t.lo = 1
LEFT JOIN season_values w ON w.country = c.country AND w.period = c.period AND w.season = 'Winter'
LEFT JOIN season_values s ON s.country = c.country AND s.period = c.period AND s.season = 'Summer'
