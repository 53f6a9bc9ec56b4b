-- Distinct full feed rows with their number of copies (DuckDB).
SELECT release_id, last_update, freq, sex, unit, geo, time_period, obs_value, obs_flag, count(*) AS copies
FROM death_observations
GROUP BY ALL
