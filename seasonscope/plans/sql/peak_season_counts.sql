-- Number of (geo, sex) series of each country peaking in each season (DuckDB).
WITH cells AS (
    UNPIVOT deaths_wide ON COLUMNS(* EXCLUDE (freq, sex, unit, geo)) INTO NAME col VALUE cell
), parsed AS (
    SELECT geo AS country, sex,
           CASE WHEN regexp_full_match(cell, '[\x00-\x20\x7f]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]*)[\x00-\x20\x7f]*')
                THEN TRY_CAST(regexp_extract(cell, '^[\x00-\x20\x7f]*([+-]?)', 1) || '0'
                              || regexp_extract(cell, '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS INTEGER)
           END AS deaths,
           month(CAST(substr(col, 2, 4) || '-01-01' AS DATE) + 7 * (CAST(substr(col, 7, 2) AS INTEGER) - 1)) AS month
    FROM cells
), monthly AS (
    SELECT country, sex, month, avg(deaths) AS avg_deaths FROM parsed GROUP BY country, sex, month
), seasons AS (
    SELECT country, sex,
           CASE WHEN month IN (12, 1, 2) THEN 'Winter' WHEN month IN (3, 4, 5) THEN 'Spring'
                WHEN month IN (6, 7, 8) THEN 'Summer' WHEN month IN (9, 10, 11) THEN 'Autumn' END AS season,
           CASE WHEN month IN (12, 1, 2) THEN 1 WHEN month IN (3, 4, 5) THEN 2
                WHEN month IN (6, 7, 8) THEN 3 WHEN month IN (9, 10, 11) THEN 4 END AS season_order,
           avg_deaths
    FROM monthly
), season_values AS (
    SELECT country, sex, season, season_order, avg(avg_deaths) AS value
    FROM seasons WHERE season IS NOT NULL GROUP BY country, sex, season, season_order
), ranked AS (
    SELECT country, sex, season, value,
           row_number() OVER (PARTITION BY country, sex ORDER BY value DESC, season_order) AS hi,
           row_number() OVER (PARTITION BY country, sex ORDER BY value ASC, season_order) AS lo
    FROM season_values WHERE value IS NOT NULL
), series AS (
    SELECT DISTINCT country, sex FROM monthly
)
, by_sex AS (
SELECT c.country, c.sex,
       p.season AS max_season, p.value AS max_value,
       t.season AS min_season, t.value AS min_value,
       p.value - t.value AS seasonality_index,
       (p.value - t.value) > 1500 AS is_anomaly
FROM series c
LEFT JOIN ranked p ON p.country = c.country AND p.sex = c.sex AND p.hi = 1
LEFT JOIN ranked t ON t.country = c.country AND t.sex = c.sex AND t.lo = 1
)
SELECT CASE WHEN n.geo IS NOT NULL THEN b.country WHEN g.geo IS NOT NULL THEN g.country ELSE substr(b.country, 1, 2) END AS country,
       b.max_season, count(*) AS series
FROM by_sex b LEFT JOIN geo_names n ON n.geo = b.country LEFT JOIN geo_regions g ON g.geo = b.country
WHERE b.max_season IS NOT NULL
GROUP BY 1, 2
