-- uses: daily_observations
WITH framed AS (
    SELECT *, list_sort(list(value::DECIMAL(30, 6)) OVER nearby) AS sorted,
           sorted[(len(sorted) + 1) // 2] + sorted[len(sorted) // 2 + 1] AS twice_median
    FROM daily_observations WHERE value > 0
    WINDOW nearby AS (PARTITION BY table_name, series, base ORDER BY obs_date
                      ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)
)
SELECT table_name, id, series, base, obs_date, value, twice_median::DOUBLE / 2 AS local_median,
       value::DOUBLE / local_median AS ratio
FROM framed
WHERE len(sorted) >= 3 AND (value > twice_median OR 4 * value::DECIMAL(30, 6) < twice_median)
