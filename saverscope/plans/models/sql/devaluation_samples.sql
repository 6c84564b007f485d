-- uses: monthly_dollar_returns
-- The months that get a probability of devaluation.
SELECT currency, m.month, m.devalued
FROM monthly_dollar_returns m JOIN monthly_dollar_returns p USING (currency)
WHERE p.month + INTERVAL 1 MONTH = m.month AND year(m.month) >= 2025
