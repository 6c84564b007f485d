SELECT 'exchange_rates' AS table_name, id, target_currency AS series, base_currency AS base,
       rate_date AS obs_date, rate AS value
FROM exchange_rates
UNION ALL SELECT 'gold_prices', id, 'XAU', '', price_date, close_usd FROM gold_prices
UNION ALL SELECT 'index_levels', id, country, '', index_date, asi_value FROM index_levels
