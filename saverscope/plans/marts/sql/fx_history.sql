-- uses: clean_fx
WITH monthly AS (
    SELECT base_currency, target_currency, date_trunc('month', rate_date)::DATE AS month,
           sum(units) AS total, count(*) AS n
    FROM clean_fx GROUP BY ALL
), compared AS (
    SELECT *, total * lag(n, 12) OVER pair AS now, lag(total, 12) OVER pair * n AS earlier
    FROM monthly WINDOW pair AS (PARTITION BY base_currency, target_currency ORDER BY month)
)
SELECT base_currency, target_currency, month,
       ((2 * total + 10000 * n) // (20000 * n)) / 100 AS avg_monthly_rate,
       (sign(now - earlier) * ((20000 * abs(now - earlier) + earlier) // (2 * earlier))) / 100
           AS yoy_change_pct
FROM compared
