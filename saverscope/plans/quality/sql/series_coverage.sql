-- uses: daily_observations
WITH usable AS (
    SELECT *,
           obs_date - lag(obs_date) OVER (PARTITION BY table_name, series, base ORDER BY obs_date)
               AS gap
    FROM daily_observations WHERE value > 0
)
SELECT table_name, o.series, o.base, count(*) AS row_count, count(u.value) AS usable_count,
       min(u.obs_date) AS first_date, arg_min(u.value, u.obs_date) AS oldest_value,
       max(u.obs_date) AS last_date, arg_max(u.value, u.obs_date) AS newest_value,
       max(gap)::INT AS longest_gap_days,
       ((SELECT max(obs_date) FROM usable) - last_date)::INT AS days_behind
FROM daily_observations o LEFT JOIN usable u USING (table_name, id)
GROUP BY table_name, o.series, o.base
