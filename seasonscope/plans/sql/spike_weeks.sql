-- Weeks with z-score above 3 against the same week number of the five previous ISO years (DuckDB).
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
SELECT geo, week, value, ref_mean, ref_sd, (value - ref_mean) / ref_sd AS z, ref_years
FROM (
    SELECT a.geo, a.week, a.value, r.ref_mean,
           sqrt(sum((b.value - r.ref_mean) * (b.value - r.ref_mean)) / (r.ref_years - 1)) AS ref_sd, r.ref_years
    FROM (SELECT * FROM w WHERE sex = 'T') a
    JOIN (
        SELECT a2.geo, a2.week, avg(b2.value) AS ref_mean, CAST(count(b2.value) AS INTEGER) AS ref_years
        FROM (SELECT * FROM w WHERE sex = 'T') a2
        JOIN (SELECT * FROM w WHERE sex = 'T') b2
          ON b2.geo = a2.geo AND b2.week_num = a2.week_num AND b2.iso_year BETWEEN a2.iso_year - 5 AND a2.iso_year - 1
        GROUP BY a2.geo, a2.week
    ) r ON r.geo = a.geo AND r.week = a.week
    JOIN (SELECT * FROM w WHERE sex = 'T') b
      ON b.geo = a.geo AND b.week_num = a.week_num AND b.iso_year BETWEEN a.iso_year - 5 AND a.iso_year - 1
    GROUP BY a.geo, a.week, a.value, r.ref_mean, r.ref_years
) WHERE ref_years >= 3 AND ref_sd <> 0 AND (value - ref_mean) / ref_sd > 3
