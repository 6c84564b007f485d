-- uses: market_days
WITH prices AS (
    SELECT country, day, unnest(['usd', 'gold', 'index']) AS asset,
           unnest([usd, gold * usd, asi]) AS price
    FROM market_days WHERE day <= last_date
), windows AS (
    SELECT bought.country, horizon_days, bought.asset, sold.price > bought.price AS gained,
           sold.price / bought.price AS growth
    FROM (SELECT *, unnest([30, 365, 1095]) AS horizon_days FROM prices) bought
    JOIN prices sold ON sold.country = bought.country AND sold.asset = bought.asset
                    AND sold.day = bought.day + horizon_days
)
SELECT country, horizon_days, asset, count(*) AS window_count,
       count(*) FILTER (gained) AS gain_count, min(growth) AS min_growth,
       avg(growth) AS mean_growth, median(growth) AS median_growth, max(growth) AS max_growth
FROM windows GROUP BY ALL
