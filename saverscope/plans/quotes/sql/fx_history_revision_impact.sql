-- uses: fx_history, upsert_fx_quotes
WITH monthly AS (
    SELECT base_currency, target_currency, date_trunc('month', rate_date)::DATE AS month,
           (sum(rate) * 1000000)::HUGEINT AS total, count(*) AS n
    FROM upsert_fx_quotes WHERE rate > 0 GROUP BY ALL
), compared AS (
    SELECT *, total * lag(n, 12) OVER pair AS now, lag(total, 12) OVER pair * n AS earlier
    FROM monthly WINDOW pair AS (PARTITION BY base_currency, target_currency ORDER BY month)
)
SELECT base_currency, target_currency, month,
       CASE WHEN avg_monthly_rate IS NULL THEN 'added' WHEN n IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type,
       avg_monthly_rate AS old_avg_rate,
       ((2 * total + 10000 * n) // (20000 * n)) / 100 AS new_avg_rate,
       yoy_change_pct AS old_yoy_pct,
       (sign(now - earlier) * ((20000 * abs(now - earlier) + earlier) // (2 * earlier))) / 100
           AS new_yoy_pct
FROM fx_history FULL JOIN compared USING (base_currency, target_currency, month)
WHERE old_avg_rate IS DISTINCT FROM new_avg_rate OR old_yoy_pct IS DISTINCT FROM new_yoy_pct
