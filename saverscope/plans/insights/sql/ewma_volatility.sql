-- uses: daily_log_returns
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *,
           row_number() OVER (PARTITION BY base_currency, target_currency ORDER BY rate_date) AS n
    FROM daily_log_returns
), smoothed AS (
    SELECT base_currency, target_currency, rate_date, n, log_return * log_return AS variance
    FROM numbered WHERE n = 1
    UNION ALL
    SELECT r.base_currency, r.target_currency, r.rate_date, r.n,
           0.94 * variance + 0.06 * log_return * log_return
    FROM smoothed s
    JOIN numbered r ON r.base_currency = s.base_currency AND r.target_currency = s.target_currency
                   AND r.n = s.n + 1
)
SELECT base_currency, target_currency, rate_date, 100 * sqrt(252 * variance) AS ewma_volatility_pct
FROM smoothed
