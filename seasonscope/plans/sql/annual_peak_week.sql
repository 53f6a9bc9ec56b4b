-- Peak week, number of weeks and total of every series and ISO year (DuckDB).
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
SELECT geo, sex, iso_year,
       arg_min(week, (-value, week)) AS peak_week, max(value) AS peak_value,
       count(*) AS weeks, sum(value) AS annual_total
FROM w GROUP BY geo, sex, iso_year
