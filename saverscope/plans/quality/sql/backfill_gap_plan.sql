-- uses: daily_observations
WITH usable AS (
    SELECT * FROM daily_observations WHERE value > 0
), calendar AS (
    SELECT table_name, series, base,
           unnest(generate_series(first_date, (SELECT max(obs_date) FROM usable),
                                  INTERVAL 1 DAY))::DATE AS obs_date
    FROM (SELECT table_name, series, base, min(obs_date) AS first_date FROM usable GROUP BY ALL)
), weekdays AS (
    SELECT *, count(value) OVER (PARTITION BY table_name, series, base ORDER BY obs_date) AS run
    FROM calendar LEFT JOIN usable USING (table_name, series, base, obs_date)
    WHERE isodow(obs_date) < 6
)
SELECT table_name, series, base, min(obs_date) AS gap_start, max(obs_date) AS gap_end,
       count(*)::INT AS missing_days
FROM weekdays WHERE value IS NULL
GROUP BY table_name, series, base, run
