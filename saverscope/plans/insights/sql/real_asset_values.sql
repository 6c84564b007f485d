-- uses: returns_comparison
WITH year_ends AS (
    SELECT DISTINCT ON (country, year) *, year(price_date)::INT AS year,
           year(min(price_date) OVER (PARTITION BY country)) AS anchor_year
    FROM returns_comparison ORDER BY price_date DESC
)
SELECT y.country, y.year, price_date,
       CASE WHEN min(i.inflation) <= -100 THEN NULL
            ELSE coalesce(product(1 + i.inflation::DOUBLE / 100), 1) END AS price_factor,
       (y.year - anchor_year + 1 - count(i.inflation))::INT AS years_missing,
       1000000 / price_factor AS real_cash, usd_position / price_factor AS real_usd,
       gold_position / price_factor AS real_gold, index_position / price_factor AS real_index
FROM year_ends y
LEFT JOIN inflation i ON i.country = y.country AND i.year BETWEEN anchor_year AND y.year
GROUP BY y.country, y.year, price_date, anchor_year, usd_position, gold_position, index_position
