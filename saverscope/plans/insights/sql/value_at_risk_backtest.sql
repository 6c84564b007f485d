-- uses: market_days
WITH prices AS (
    SELECT country, day, unnest(['usd', 'gold', 'index']) AS asset,
           unnest([usd, gold * usd, asi])::DOUBLE AS price
    FROM market_days WHERE day <= last_date AND isodow(day) <= 5
), losses AS (
    SELECT country, asset, day, (lag(price) OVER days - price) / lag(price) OVER days AS loss
    FROM prices WINDOW days AS (PARTITION BY country, asset ORDER BY day)
), tested AS (
    SELECT *, list_reverse_sort(list(loss) OVER past)[:3] AS worst
    FROM losses WHERE loss IS NOT NULL
    WINDOW past AS (PARTITION BY country, asset ORDER BY day
                    ROWS BETWEEN 252 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER past = 252
)
SELECT country, asset, year(day)::INT AS year, count(*) AS days_tested,
       count(*) FILTER (loss - worst[3] > 1e-9) AS breaches, max(loss) AS worst_loss,
       max(day) AS last_date, arg_max(worst[3], day) AS value_at_risk,
       arg_max(list_avg(worst), day) AS expected_shortfall
FROM tested GROUP BY ALL
