-- uses: monthly_dollar_returns
WITH moves AS (SELECT * FROM markets JOIN monthly_dollar_returns USING (currency))
SELECT peer_group, a.country AS country_a, b.country AS country_b, count(*) AS months_used,
       if(min(a.monthly_return) < max(a.monthly_return)
          AND min(b.monthly_return) < max(b.monthly_return),
          round(corr(a.monthly_return, b.monthly_return), 3), NULL) AS correlation
FROM moves a JOIN moves b USING (peer_group, month)
WHERE a.country < b.country
GROUP BY peer_group, a.country, b.country
HAVING count(*) >= 12
