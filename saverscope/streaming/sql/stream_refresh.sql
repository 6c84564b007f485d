-- uses: merged_exchange_rates as exchange_rates, merged_gold_prices as gold_prices
-- uses: merged_index_levels as index_levels, merged_inflation as inflation
-- uses: merged_interest_rates as interest_rates, annual_summary
SELECT * FROM annual_summary
