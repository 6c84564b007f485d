-- uses: clean_fx
SELECT f.base_currency, target_currency, rate_date, f.units / usd.units AS implied_rate,
       median(implied_rate) OVER day AS median_rate, count(*) OVER day AS peer_count,
       peer_count >= 3 AND implied_rate / median_rate NOT BETWEEN 0.99 AND 1.01 AS is_outlier
FROM clean_fx f JOIN clean_fx usd USING (target_currency, rate_date)
WHERE f.base_currency IN ('GBP', 'EUR') AND usd.base_currency = 'USD'
WINDOW day AS (PARTITION BY f.base_currency, rate_date)
