-- uses: month_end_returns
SELECT country,
       if(count(DISTINCT usd_return) > 1 AND count(DISTINCT gold_return) > 1,
          round(corr(usd_return, gold_return), 3), NULL) AS usd_gold_correlation,
       if(count(DISTINCT usd_return) > 1 AND count(DISTINCT asi_return) > 1,
          round(corr(usd_return, asi_return), 3), NULL) AS usd_asi_correlation,
       if(count(DISTINCT gold_return) > 1 AND count(DISTINCT asi_return) > 1,
          round(corr(gold_return, asi_return), 3), NULL) AS gold_asi_correlation,
       count(usd_return) AS months_used
FROM markets LEFT JOIN month_end_returns USING (country)
GROUP BY country
