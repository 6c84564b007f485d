WITH years AS (
    SELECT country, ln((100 + i.inflation::DECIMAL(20, 14))::DOUBLE / 100) AS prices,
           ln((100 + rate_pct::DECIMAL(20, 14))::DOUBLE / 100) AS interest
    FROM inflation i JOIN interest_rates USING (country, year)
    WHERE rate_type = 'deposit' AND i.inflation > -100 AND rate_pct > -100
)
SELECT country, avg(prices) AS mean_inflation, stddev_samp(prices) AS inflation_spread,
       avg(interest - prices) AS mean_real_return
FROM years GROUP BY country HAVING count(*) >= 3
