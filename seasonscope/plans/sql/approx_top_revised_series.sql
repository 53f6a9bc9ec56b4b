-- The 20 series with the most valid feed rows (exact counts) (DuckDB).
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
SELECT geo, sex, count(*) AS approx_rows FROM valid GROUP BY geo, sex ORDER BY approx_rows DESC, geo, sex LIMIT 20
