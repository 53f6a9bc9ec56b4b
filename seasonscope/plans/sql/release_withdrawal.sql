-- Series-weeks whose current value came from a release with a wrong row count, and what they fall back to (DuckDB).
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
), delivered AS (
    SELECT release_id, count(*) AS actual_rows,
           count(*) FILTER (WHERE first_copy) AS distinct_rows
    FROM (SELECT release_id,
                 row_number() OVER (PARTITION BY release_id, last_update, freq, sex, unit, geo, time_period, obs_value, obs_flag) = 1 AS first_copy
          FROM death_observations)
    GROUP BY release_id
), faulty AS (
    SELECT r.release_id FROM data_releases r JOIN delivered d ON d.release_id = r.release_id
    WHERE r.declared_rows <> d.actual_rows
), before AS (
    SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY geo, sex, time_period ORDER BY last_update DESC, release_id DESC, obs_value DESC NULLS LAST, obs_flag DESC NULLS LAST) = 1
), after AS (
    SELECT * FROM valid WHERE release_id NOT IN (SELECT release_id FROM faulty)
    QUALIFY row_number() OVER (PARTITION BY geo, sex, time_period ORDER BY last_update DESC, release_id DESC, obs_value DESC NULLS LAST, obs_flag DESC NULLS LAST) = 1
)
SELECT b.geo, b.sex, b.time_period, b.release_id AS withdrawn_release, b.obs_value AS withdrawn_value, a.obs_value AS value,
       a.obs_flag AS flag, a.last_update, a.release_id, a.release_id IS NULL AS removed
FROM before b LEFT JOIN after a ON a.geo = b.geo AND a.sex = b.sex AND a.time_period = b.time_period
WHERE b.release_id IN (SELECT release_id FROM faulty)
