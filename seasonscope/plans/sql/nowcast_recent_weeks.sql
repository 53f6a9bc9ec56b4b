-- Final totals of recent weeks, projected from what was known of earlier weeks at the same age (DuckDB).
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
), totals AS (
    SELECT *, CAST(CAST(make_date(CAST(substr(time_period, 1, 4) AS INTEGER), 1, 4)
                - CAST(isodow(make_date(CAST(substr(time_period, 1, 4) AS INTEGER), 1, 4)) - 1 AS INTEGER)
                + 7 * (CAST(substr(time_period, 7, 2) AS INTEGER) - 1) AS DATE) + 7 AS TIMESTAMP) AT TIME ZONE 'UTC' AS week_end
    FROM valid WHERE sex = 'T'
), weeks AS (
    SELECT geo, time_period, week_end, (SELECT max(last_update) FROM totals) - week_end AS age, obs_value AS final
    FROM totals
    QUALIFY row_number() OVER (PARTITION BY geo, time_period ORDER BY last_update DESC, release_id DESC, obs_value DESC NULLS LAST, obs_flag DESC NULLS LAST) = 1
), recent AS (
    SELECT * FROM weeks WHERE age BETWEEN INTERVAL 0 DAY AND INTERVAL 182 DAY AND final IS NOT NULL
), known AS (
    SELECT r.geo, r.time_period AS week, w.time_period, w.final, t.obs_value AS early
    FROM recent r
    JOIN weeks w ON w.geo = r.geo AND w.age > INTERVAL 182 DAY AND w.age <= INTERVAL 910 DAY
    JOIN totals t ON t.geo = w.geo AND t.time_period = w.time_period AND t.last_update <= w.week_end + r.age
    QUALIFY row_number() OVER (PARTITION BY r.geo, r.time_period, w.time_period
                               ORDER BY t.last_update DESC, t.release_id DESC, t.obs_value DESC NULLS LAST) = 1
), factors AS (
    SELECT geo, week, count(*) AS training_weeks, sum(final) / nullif(sum(early), 0) AS factor
    FROM known WHERE early IS NOT NULL AND final IS NOT NULL GROUP BY geo, week
)
SELECT r.geo, r.time_period AS week, r.final AS reported, coalesce(f.training_weeks, 0) AS training_weeks, f.factor,
       r.final * f.factor AS estimate
FROM recent r LEFT JOIN factors f ON f.geo = r.geo AND f.week = r.time_period
