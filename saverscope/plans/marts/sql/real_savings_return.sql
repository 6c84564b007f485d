WITH rates AS (
    SELECT country, year, i.inflation AS inflation_rate_pct, rate_pct AS deposit_rate_pct,
           (i.inflation::DECIMAL(38, 14) * 100000000000000)::HUGEINT AS i_units,
           (rate_pct::DECIMAL(38, 14) * 100000000000000)::HUGEINT - i_units AS margin,
           nullif(10000000000000000 + i_units, 0) AS prices
    FROM inflation i JOIN interest_rates USING (country, year)
    WHERE rate_type = 'deposit' AND i.inflation IS NOT NULL AND rate_pct IS NOT NULL
)
SELECT country, year, inflation_rate_pct, deposit_rate_pct,
       round(deposit_rate_pct::DECIMAL(38, 14) - inflation_rate_pct, 2)::DOUBLE
           AS approx_real_return_pct,
       (sign(margin) * sign(prices) * ((20000 * abs(margin) + abs(prices)) // (2 * abs(prices))))
           / 100 AS fisher_real_return_pct,
       if(margin > 0, 'positive_real_return', 'negative_real_return') AS real_return_flag
FROM rates
