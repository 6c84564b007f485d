-- uses: market_days
SELECT country, day AS month_end, usd_rate, gold_close_usd, asi_value,
       usd / lag(usd) OVER market - 1 AS usd_return,
       gold / lag(gold) OVER market - 1 AS gold_return,
       asi / lag(asi) OVER market - 1 AS asi_return
FROM market_days
WHERE day = last_day(day)
WINDOW market AS (PARTITION BY country ORDER BY day)
