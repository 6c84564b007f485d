-- uses: month_end_returns
WITH months AS (
    SELECT country, month_end, row_number() OVER (PARTITION BY country ORDER BY month_end) AS n,
           (usd_rate::DECIMAL(38, 6) * 1000000)::HUGEINT AS u,
           (gold_close_usd * 100)::HUGEINT * u AS g, (asi_value * 100)::HUGEINT AS i
    FROM month_end_returns
), choices AS (
    SELECT m.*, CASE WHEN m.u * y.g >= m.g * y.u AND m.u * y.i >= m.i * y.u THEN 'usd'
                     WHEN m.g * y.i >= m.i * y.g THEN 'gold' ELSE 'index' END AS winner
    FROM months m JOIN months y ON y.country = m.country AND y.n = m.n - 12
), steps AS (
    SELECT m.country, m.month_end, m.winner,
           (m.u / s.u + m.g / s.g + m.i / s.i) / 3 AS held,
           coalesce((m.u / p.u + m.g / p.g + m.i / p.i) / 3, 1) AS even_step,
           CASE p.winner WHEN 'usd' THEN m.u / p.u WHEN 'gold' THEN m.g / p.g
                         WHEN 'index' THEN m.i / p.i ELSE 1 END AS winner_step
    FROM choices m
    JOIN choices s ON s.country = m.country AND s.n = 13
    LEFT JOIN choices p ON p.country = m.country AND p.n = m.n - 1
), growths AS (
    SELECT *, [held, product(even_step) OVER so_far, product(winner_step) OVER so_far] AS growth
    FROM steps WINDOW so_far AS (PARTITION BY country ORDER BY month_end)
), valued AS (
    SELECT country, unnest(['hold', 'rebalance', 'momentum']) AS strategy, month_end,
           1000000 * unnest(growth) AS value, winner
    FROM growths
)
SELECT country, strategy, month_end, value,
       max(value) OVER (PARTITION BY country, strategy ORDER BY month_end) AS peak_value,
       if(strategy = 'momentum', winner, NULL) AS chosen_asset
FROM valued
