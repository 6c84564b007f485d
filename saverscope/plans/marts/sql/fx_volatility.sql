-- uses: daily_log_returns
SELECT base_currency, target_currency, rate_date, rate,
       round(stddev_samp(log_return) OVER recent * sqrt(252) * 100, 2)
           AS rolling_30d_annualized_volatility_pct
FROM daily_log_returns
WINDOW recent AS (PARTITION BY base_currency, target_currency ORDER BY rate_date ROWS 29 PRECEDING)
