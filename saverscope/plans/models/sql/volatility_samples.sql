-- uses: daily_log_returns
-- The months that get a volatility forecast.
WITH months AS (
    SELECT base_currency, target_currency, date_trunc('month', rate_date)::DATE AS month,
           stddev_samp(log_return) * sqrt(252) * 100 AS pct
    FROM daily_log_returns GROUP BY ALL HAVING count(*) >= 10
)
SELECT base_currency, target_currency, m.month, p.pct AS previous_pct, m.pct AS actual_pct
FROM months m JOIN months p USING (base_currency, target_currency)
WHERE p.month + INTERVAL 1 MONTH = m.month AND year(m.month) >= 2025
