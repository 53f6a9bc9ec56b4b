-- Series-weeks where the clean snapshot and the feed's current values disagree (DuckDB).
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
checked AS (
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
), latest AS (
    SELECT geo, sex, time_period, obs_value AS value, obs_flag AS flag, last_update, release_id, versions
    FROM (
        SELECT *,
               row_number() OVER (PARTITION BY geo, sex, time_period
                                  ORDER BY last_update DESC, release_id DESC, obs_value DESC NULLS LAST,
                                           obs_flag DESC NULLS LAST) AS rn,
               count(DISTINCT release_id) OVER (PARTITION BY geo, sex, time_period) AS versions
        FROM valid
    ) WHERE rn = 1
)
SELECT coalesce(s.geo, f.geo) AS geo, coalesce(s.sex, f.sex) AS sex, coalesce(s.week, f.time_period) AS week,
       s.value AS snapshot_value, f.value AS feed_value,
       CASE WHEN f.geo IS NULL THEN 'snapshot_only' WHEN s.geo IS NULL THEN 'feed_only' ELSE 'different' END AS status
FROM w s
FULL OUTER JOIN (SELECT * FROM latest WHERE value IS NOT NULL) f
  ON f.geo = s.geo AND f.sex = s.sex AND f.time_period = s.week
WHERE f.geo IS NULL OR s.geo IS NULL OR abs(s.value - f.value) > 0.5
