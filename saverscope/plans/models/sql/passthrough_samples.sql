WITH years AS (
    SELECT country, year, ln(1 + i.inflation::DOUBLE / 100) AS prices,
           arg_max(rate, rate_date)::DOUBLE AS rate
    FROM markets
    JOIN inflation i USING (country)
    JOIN exchange_rates ON target_currency = currency AND year(rate_date) = year
    WHERE i.inflation > -100 AND base_currency = 'USD' AND rate > 0
    GROUP BY ALL
)
SELECT y.prices AS target, 1::DOUBLE AS intercept, ln(y.rate / p.rate) AS depreciation,
       p.prices AS prior_inflation
FROM years y JOIN years p ON p.country = y.country AND p.year = y.year - 1
