-- Regions ranked within their country by 2020-2024 excess per 100,000 inhabitants (DuckDB).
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
), excess AS (
    SELECT t.geo, count(*) AS weeks, sum(t.value - b.baseline) AS excess
    FROM (SELECT * FROM w WHERE sex = 'T' AND iso_year BETWEEN 2020 AND 2024) t
    JOIN (SELECT geo, week_num, avg(value) AS baseline
          FROM w WHERE sex = 'T' AND iso_year BETWEEN 2015 AND 2019 GROUP BY geo, week_num) b
      ON b.geo = t.geo AND b.week_num = least(t.week_num, 52)
    GROUP BY t.geo
), population AS (
    SELECT geo, avg(persons) AS population
    FROM (SELECT geo, year, avg(persons) AS persons FROM geo_population
          WHERE sex = 'T' AND year BETWEEN 2020 AND 2024 GROUP BY geo, year)
    GROUP BY geo
)
SELECT r.country, r.geo, e.weeks, e.excess, p.population, e.excess / p.population * 100000 AS excess_per_100k,
       CAST(dense_rank() OVER (PARTITION BY r.country ORDER BY e.excess / p.population * 100000 DESC) AS INTEGER) AS rank
FROM excess e JOIN geo_regions r ON r.geo = e.geo JOIN population p ON p.geo = e.geo
WHERE p.population > 0
