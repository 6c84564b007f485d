-- uses: purchasing_power, real_savings_return, returns_comparison
WITH cash AS (
    SELECT DISTINCT ON (country) * FROM purchasing_power ORDER BY year DESC
), deposits AS (
    SELECT country, count(*) AS compared,
           count(*) FILTER (real_return_flag = 'positive_real_return') AS beating
    FROM real_savings_return GROUP BY country
), assets AS (
    SELECT DISTINCT ON (country) *, min(price_date) OVER (PARTITION BY country) AS anchor_date,
           [1000000, usd_position, gold_position, index_position] AS worth
    FROM returns_comparison ORDER BY price_date DESC
)
SELECT country, currency, cash.year AS cash_year, real_value_of_1m AS cash_real_value,
       coalesce(compared, 0) AS years_compared, coalesce(beating, 0) AS years_beating_inflation,
       anchor_date, price_date AS as_of_date, usd_position, gold_position, index_position,
       ['cash', 'usd', 'gold', 'index'][list_position(worth, list_max(worth))] AS best_asset
FROM markets
LEFT JOIN cash USING (country) LEFT JOIN deposits USING (country) LEFT JOIN assets USING (country)
