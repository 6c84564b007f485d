-- uses: real_savings_return
WITH factors AS (
    SELECT r.country, r.year,
           if(min(least(e.deposit_rate_pct, e.inflation_rate_pct)) <= -100, NULL, 1) AS defined,
           coalesce(product(1 + e.deposit_rate_pct::DOUBLE / 100), 1) AS interest,
           coalesce(product(1 + e.inflation_rate_pct::DOUBLE / 100), 1) AS prices
    FROM real_savings_return r
    LEFT JOIN real_savings_return e ON e.country = r.country AND e.year >= 2020 AND e.year < r.year
    WHERE r.year >= 2020
    GROUP BY r.country, r.year
)
SELECT country, year, defined * 1000000 * interest AS nominal_balance,
       defined * prices AS price_factor, nominal_balance / price_factor AS real_balance
FROM factors
