-- Distinct invalid week labels of the feed with counts and an obvious correction (DuckDB).
WITH labels AS (
    SELECT time_period, count(*) AS rows, count(DISTINCT release_id) AS releases
    FROM death_observations
    WHERE NOT coalesce(regexp_full_match(time_period, '[0-9]{4}-W[0-9]{2}')
                       AND TRY_CAST(substr(time_period, 7, 2) AS INTEGER) BETWEEN 1
                           AND CAST(strftime(make_date(TRY_CAST(substr(time_period, 1, 4) AS INTEGER), 12, 28), '%V') AS INTEGER),
                       false)
    GROUP BY time_period
), candidates AS (
    SELECT *, CASE WHEN regexp_full_match(time_period, '[0-9]{4}W[0-9]{2}') THEN substr(time_period, 1, 4) || '-' || substr(time_period, 5)
                   WHEN regexp_full_match(time_period, '[0-9]{4}-W[0-9]') THEN substr(time_period, 1, 6) || '0' || substr(time_period, 7)
              END AS candidate
    FROM labels
)
SELECT time_period, rows, releases,
       CASE WHEN CAST(substr(candidate, 7, 2) AS INTEGER) BETWEEN 1
                 AND CAST(strftime(make_date(CAST(substr(candidate, 1, 4) AS INTEGER), 12, 28), '%V') AS INTEGER)
            THEN candidate END AS suggested
FROM candidates
