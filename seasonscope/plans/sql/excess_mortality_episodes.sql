-- Runs of at least two weeks with excess mortality above 10 percent (DuckDB).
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
    SELECT t.geo, t.week, t.value, b.baseline, b.baseline_weeks, t.value - b.baseline AS excess,
           CASE WHEN b.baseline <> 0 THEN 100.0 * (t.value - b.baseline) / b.baseline END AS pscore
    FROM (SELECT * FROM w WHERE sex = 'T' AND iso_year BETWEEN 2020 AND 2024) t
    JOIN (SELECT geo, week_num, avg(value) AS baseline, count(*) AS baseline_weeks
          FROM w WHERE sex = 'T' AND iso_year BETWEEN 2015 AND 2019 GROUP BY geo, week_num) b
      ON b.geo = t.geo AND b.week_num = least(t.week_num, 52)
), high AS (
    SELECT e.*, (w.monday - DATE '2000-01-03') // 7 AS i
    FROM excess e JOIN w ON w.geo = e.geo AND w.week = e.week AND w.sex = 'T' WHERE e.pscore > 10
), runs AS (
    SELECT *, i - row_number() OVER (PARTITION BY geo ORDER BY i) AS run FROM high
)
SELECT geo, min(week) AS start_week, max(week) AS end_week, CAST(count(*) AS INTEGER) AS weeks, sum(excess) AS excess,
       100 * sum(excess) / sum(baseline) AS pscore, first(week ORDER BY value DESC, i) AS peak_week, max(value) AS peak_value
FROM runs GROUP BY geo, run HAVING count(*) >= 2
