-- uses: purchasing_power, fx_history, real_savings_return, returns_comparison, fx_volatility
-- uses: gold_local_price, index_drawdown, annual_summary, asset_correlation
-- The number of nulls in every column of every mart.
SELECT 'purchasing_power' AS mart, name AS column_name, value AS nulls
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM purchasing_power) ON COLUMNS(*))
UNION ALL SELECT 'fx_history', *
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM fx_history) ON COLUMNS(*))
UNION ALL SELECT 'real_savings_return', *
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM real_savings_return) ON COLUMNS(*))
UNION ALL SELECT 'returns_comparison', *
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM returns_comparison) ON COLUMNS(*))
UNION ALL SELECT 'fx_volatility', *
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM fx_volatility) ON COLUMNS(*))
UNION ALL SELECT 'gold_local_price', *
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM gold_local_price) ON COLUMNS(*))
UNION ALL SELECT 'index_drawdown', *
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM index_drawdown) ON COLUMNS(*))
UNION ALL SELECT 'annual_summary', *
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM annual_summary) ON COLUMNS(*))
UNION ALL SELECT 'asset_correlation', *
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM asset_correlation) ON COLUMNS(*))
