SELECT 'exchange_rates' AS table_name, target_currency AS series, base_currency AS base,
       rate_date::TEXT AS period, id, rate::DECIMAL(26, 14) AS value, source, loaded_at
FROM exchange_rates
UNION ALL
SELECT 'gold_prices', 'XAU', '', price_date::TEXT, id, close_usd, source, loaded_at FROM gold_prices
UNION ALL
SELECT 'index_levels', country, '', index_date::TEXT, id, asi_value, source, loaded_at
FROM index_levels
UNION ALL
SELECT 'inflation', country, '', year::TEXT, id, inflation, source, loaded_at FROM inflation
UNION ALL
SELECT 'interest_rates', country, '', year::TEXT, id, rate_pct, source, loaded_at
FROM interest_rates WHERE rate_type = 'deposit'
