-- Mean weekly value for every combination of country, sex and season, with all subtotals (DuckDB).
WITH cells AS (
    UNPIVOT deaths_wide ON COLUMNS(* EXCLUDE (freq, sex, unit, geo)) INTO NAME col VALUE cell
), usable AS (
    SELECT geo, sex, substr(col, 2, 4) || '-W' || substr(col, 7, 2) AS week,
           CAST(regexp_extract(trim(cell), '^([0-9]+(\.[0-9]+)?)( (\pL+))?$', 1) AS DOUBLE) AS value,
           NULLIF(regexp_extract(trim(cell), '^([0-9]+(\.[0-9]+)?)( (\pL+))?$', 4), '') AS flag
    FROM cells
    WHERE regexp_full_match(trim(cell), '[0-9]+(\.[0-9]+)?( \pL+)?')
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY geo, sex, week ORDER BY value DESC, flag ASC NULLS FIRST) AS rn
    FROM usable
), w AS (
    SELECT geo, sex, week,
           CAST(make_date(CAST(substr(week, 1, 4) AS INTEGER), 1, 4)
                - CAST(isodow(make_date(CAST(substr(week, 1, 4) AS INTEGER), 1, 4)) - 1 AS INTEGER)
                + 7 * (CAST(substr(week, 7, 2) AS INTEGER) - 1) AS DATE) AS monday,
           value, flag,
           CAST(substr(week, 1, 4) AS INTEGER) AS iso_year,
           CAST(substr(week, 7, 2) AS INTEGER) AS week_num
    FROM ranked WHERE rn = 1
),
attrs AS (
    SELECT geo, geo AS country, 0 AS level FROM geo_names WHERE kind = 'country'
    UNION ALL
    SELECT geo, country, level FROM geo_regions WHERE geo NOT IN (SELECT geo FROM geo_names WHERE kind = 'country')
)
SELECT a.country, w.sex,
       CASE WHEN month(w.monday + 3) IN (12, 1, 2) THEN 'Winter' WHEN month(w.monday + 3) IN (3, 4, 5) THEN 'Spring'
            WHEN month(w.monday + 3) IN (6, 7, 8) THEN 'Summer' ELSE 'Autumn' END AS season,
       avg(w.value) AS avg_value, count(*) AS weeks
FROM w JOIN attrs a ON a.geo = w.geo
GROUP BY CUBE (a.country, w.sex, season)
