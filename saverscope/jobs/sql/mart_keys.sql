-- uses: purchasing_power, fx_history, real_savings_return, returns_comparison, fx_volatility
-- uses: gold_local_price, index_drawdown, annual_summary, asset_correlation
-- The series and period of every row of every mart.
SELECT 'purchasing_power' AS mart, [country] AS series, year::VARCHAR AS period
FROM purchasing_power
UNION ALL SELECT 'fx_history', [base_currency, target_currency], month FROM fx_history
UNION ALL SELECT 'real_savings_return', [country], year FROM real_savings_return
UNION ALL SELECT 'returns_comparison', [country], price_date FROM returns_comparison
UNION ALL SELECT 'fx_volatility', [base_currency, target_currency], rate_date FROM fx_volatility
UNION ALL SELECT 'gold_local_price', [country], price_date FROM gold_local_price
UNION ALL SELECT 'index_drawdown', [country], index_date FROM index_drawdown
UNION ALL SELECT 'annual_summary', [country], year FROM annual_summary
UNION ALL SELECT 'asset_correlation', [country], NULL FROM asset_correlation
