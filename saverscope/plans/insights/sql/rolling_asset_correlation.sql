-- uses: month_end_returns
SELECT r.country, r.month_end,
       if(count(DISTINCT w.usd_return) > 1 AND count(DISTINCT w.gold_return) > 1,
          round(corr(w.usd_return, w.gold_return), 3), NULL) AS usd_gold_correlation,
       if(count(DISTINCT w.usd_return) > 1 AND count(DISTINCT w.asi_return) > 1,
          round(corr(w.usd_return, w.asi_return), 3), NULL) AS usd_asi_correlation,
       if(count(DISTINCT w.gold_return) > 1 AND count(DISTINCT w.asi_return) > 1,
          round(corr(w.gold_return, w.asi_return), 3), NULL) AS gold_asi_correlation
FROM month_end_returns r
JOIN month_end_returns w
  ON w.country = r.country AND date_diff('month', w.month_end, r.month_end) BETWEEN 0 AND 11
GROUP BY r.country, r.month_end
HAVING count(w.usd_return) = 12
