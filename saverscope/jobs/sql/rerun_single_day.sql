-- uses: yesterdays_responses as feed_responses, merged_exchange_rates as exchange_rates
-- uses: merged_gold_prices as gold_prices, merged_index_levels as index_levels
-- uses: returns_comparison
SELECT DISTINCT ON (country) * FROM returns_comparison ORDER BY price_date DESC
