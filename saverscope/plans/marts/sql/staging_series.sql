SELECT 'exchange_rates' AS table_name, id, target_currency AS series, base_currency AS base,
       rate_date::VARCHAR AS period, rate::DECIMAL(26, 14) AS value, NULL::VARCHAR AS source,
       loaded_at
FROM exchange_rates WHERE rate > 0
UNION ALL
SELECT 'gold_prices', id, 'XAU', '', price_date::VARCHAR, close_usd, source, loaded_at
FROM gold_prices WHERE close_usd > 0
UNION ALL
SELECT 'index_levels', id, country, '', index_date::VARCHAR, asi_value, NULL, loaded_at
FROM index_levels WHERE asi_value > 0
UNION ALL
SELECT 'inflation', id, country, '', year::VARCHAR, i.inflation, NULL, loaded_at
FROM inflation i WHERE i.inflation IS NOT NULL
UNION ALL
SELECT 'interest_rates', id, country, '', year::VARCHAR, rate_pct, NULL, loaded_at
FROM interest_rates WHERE rate_pct IS NOT NULL AND rate_type = 'deposit'
