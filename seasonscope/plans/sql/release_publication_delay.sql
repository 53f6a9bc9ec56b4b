-- First publications of each release by whole weeks since their ISO week ended (DuckDB).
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
), first AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY geo, sex, time_period ORDER BY last_update, release_id) AS rn
        FROM valid WHERE obs_value IS NOT NULL
    ) WHERE rn = 1
), delays AS (
    SELECT release_id,
           CAST(floor((epoch(last_update) - epoch(CAST(
               make_date(CAST(substr(time_period, 1, 4) AS INTEGER), 1, 4)
                 - CAST(isodow(make_date(CAST(substr(time_period, 1, 4) AS INTEGER), 1, 4)) - 1 AS INTEGER)
                 + 7 * CAST(substr(time_period, 7, 2) AS INTEGER) AS TIMESTAMP))) / 604800) AS INTEGER) AS delay_weeks
    FROM first
), counts AS (
    SELECT release_id, delay_weeks, count(*) AS first_values FROM delays GROUP BY release_id, delay_weeks
)
SELECT c.release_id, r.published_at, c.delay_weeks, c.first_values,
       c.first_values / sum(c.first_values) OVER (PARTITION BY c.release_id) AS share,
       sum(c.first_values) OVER (PARTITION BY c.release_id ORDER BY c.delay_weeks)
         / sum(c.first_values) OVER (PARTITION BY c.release_id) AS cum_share
FROM counts c LEFT JOIN data_releases r ON r.release_id = c.release_id
