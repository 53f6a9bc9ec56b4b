-- Weeks first published over 10 percent above their usual level, and whether they still are (DuckDB).
WITH checked AS (
    SELECT *,
           CASE
               WHEN freq IS DISTINCT FROM 'W' THEN 'freq'
               WHEN unit IS DISTINCT FROM 'NR' THEN 'unit'
               WHEN coalesce(upper(sex) NOT IN ('F', 'M', 'T'), true) THEN 'sex'
               WHEN NOT coalesce(regexp_full_match(geo, '\S(.*\S)?'), false) THEN 'geo'
               WHEN NOT coalesce(regexp_full_match(time_period, '[0-9]{4}-W[0-9]{2}')
                                 AND TRY_CAST(substr(time_period, 7, 2) AS INTEGER) BETWEEN 1
                                     AND CAST(strftime(make_date(TRY_CAST(substr(time_period, 1, 4) AS INTEGER), 12, 28), '%V') AS INTEGER),
                                 false) THEN 'time_period'
               WHEN obs_value < 0 THEN 'value'
               WHEN (obs_value IS NULL) <> (obs_flag IS NOT DISTINCT FROM ':') THEN 'flag'
           END AS reason
    FROM death_observations
), valid AS (
    SELECT release_id, last_update, freq, upper(sex) AS sex, unit, geo, time_period, obs_value, obs_flag
    FROM checked WHERE reason IS NULL
), cells AS (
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
), base AS (
    SELECT geo, week_num, avg(value) AS baseline FROM w
    WHERE sex = 'T' AND iso_year BETWEEN 2015 AND 2019 GROUP BY geo, week_num HAVING avg(value) > 0
), compared AS (
    SELECT v.*, b.baseline, 100 * (v.obs_value - b.baseline) / b.baseline AS pscore
    FROM valid v JOIN base b ON b.geo = v.geo AND b.week_num = least(CAST(substr(v.time_period, 7, 2) AS INTEGER), 52)
    WHERE v.sex = 'T' AND substr(v.time_period, 1, 4) BETWEEN '2020' AND '2024'
), raised AS (
    SELECT * FROM compared WHERE pscore > 10
    QUALIFY row_number() OVER (PARTITION BY geo, time_period ORDER BY last_update, release_id, obs_value DESC) = 1
), now AS (
    SELECT * FROM compared QUALIFY row_number() OVER (PARTITION BY geo, time_period ORDER BY last_update DESC, release_id DESC, obs_value DESC NULLS LAST, obs_flag DESC NULLS LAST) = 1
)
SELECT r.geo, r.time_period, r.last_update AS alerted_at, r.release_id, r.obs_value AS value, r.baseline, r.pscore,
       coalesce(n.pscore > 10, false) AS active
FROM raised r JOIN now n ON n.geo = r.geo AND n.time_period = r.time_period
