-- Seasonality ranking of current total values, weeks dated by their ISO Monday (DuckDB).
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
SELECT c.country, p.season AS max_season, p.value AS max_value, t.season AS min_season, t.value AS min_value,
       p.value - t.value AS seasonality_index, (p.value - t.value) > 1500 AS is_anomaly
FROM (SELECT DISTINCT geo AS country FROM latest WHERE sex = 'T' AND value IS NOT NULL) c
LEFT JOIN (
    SELECT country, season, value, row_number() OVER (PARTITION BY country ORDER BY value DESC, so) AS hi
    FROM (SELECT country, season, so, avg(m) AS value FROM (
        SELECT country, month, avg(value) AS m,
               CASE WHEN month IN (12, 1, 2) THEN 'Winter' WHEN month IN (3, 4, 5) THEN 'Spring'
                    WHEN month IN (6, 7, 8) THEN 'Summer' ELSE 'Autumn' END AS season,
               CASE WHEN month IN (12, 1, 2) THEN 1 WHEN month IN (3, 4, 5) THEN 2 WHEN month IN (6, 7, 8) THEN 3 ELSE 4 END AS so
        FROM (SELECT geo AS country, value,
                     month(make_date(CAST(substr(time_period, 1, 4) AS INTEGER), 1, 4)
                           - CAST(isodow(make_date(CAST(substr(time_period, 1, 4) AS INTEGER), 1, 4)) - 1 AS INTEGER)
                           + 7 * (CAST(substr(time_period, 7, 2) AS INTEGER) - 1)) AS month
              FROM latest WHERE sex = 'T' AND value IS NOT NULL)
        GROUP BY country, month) GROUP BY country, season, so)
) p ON p.country = c.country AND p.hi = 1
LEFT JOIN (
    SELECT country, season, value, row_number() OVER (PARTITION BY country ORDER BY value ASC, so) AS lo
    FROM (SELECT country, season, so, avg(m) AS value FROM (
        SELECT country, month, avg(value) AS m,
               CASE WHEN month IN (12, 1, 2) THEN 'Winter' WHEN month IN (3, 4, 5) THEN 'Spring'
                    WHEN month IN (6, 7, 8) THEN 'Summer' ELSE 'Autumn' END AS season,
               CASE WHEN month IN (12, 1, 2) THEN 1 WHEN month IN (3, 4, 5) THEN 2 WHEN month IN (6, 7, 8) THEN 3 ELSE 4 END AS so
        FROM (SELECT geo AS country, value,
                     month(make_date(CAST(substr(time_period, 1, 4) AS INTEGER), 1, 4)
                           - CAST(isodow(make_date(CAST(substr(time_period, 1, 4) AS INTEGER), 1, 4)) - 1 AS INTEGER)
                           + 7 * (CAST(substr(time_period, 7, 2) AS INTEGER) - 1)) AS month
              FROM latest WHERE sex = 'T' AND value IS NOT NULL)
        GROUP BY country, month) GROUP BY country, season, so)
) t ON t.country = c.country AND t.lo = 1
ORDER BY seasonality_index DESC NULLS LAST, c.country
