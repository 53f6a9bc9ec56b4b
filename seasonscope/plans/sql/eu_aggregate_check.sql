-- EU27_2020 total against the sum of member countries, week by week (DuckDB).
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
)
SELECT a.week, a.value AS aggregate, coalesce(m.s, 0.0) AS members_sum, coalesce(m.n, 0) AS members_reporting,
       (SELECT count(*) FROM geo_names WHERE eu_member) AS members_total,
       a.value - coalesce(m.s, 0.0) AS diff,
       CASE WHEN a.value <> 0 THEN (a.value - coalesce(m.s, 0.0)) / a.value END AS rel_diff
FROM (SELECT week, value FROM w WHERE sex = 'T' AND geo = 'EU27_2020') a
LEFT JOIN (SELECT week, sum(value) AS s, count(*) AS n FROM w
           WHERE sex = 'T' AND geo IN (SELECT geo FROM geo_names WHERE eu_member) GROUP BY week) m
  ON m.week = a.week
