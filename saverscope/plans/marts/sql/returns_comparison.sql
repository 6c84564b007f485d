-- uses: market_days
WITH anchored AS (
    SELECT *, first(usd) OVER market AS usd0, first(gold) OVER market AS gold0,
           first(asi) OVER market AS asi0
    FROM market_days
    WHERE day <= last_date
    WINDOW market AS (PARTITION BY country ORDER BY day)
)
SELECT country, day AS price_date, usd_rate, gold_close_usd, asi_value,
       ((200000000 * usd + usd0) // (2 * usd0)) / 100 AS usd_position,
       ((200000000 * usd * gold + usd0 * gold0) // (2 * usd0 * gold0)) / 100 AS gold_position,
       ((200000000 * asi + asi0) // (2 * asi0)) / 100 AS index_position
FROM anchored
