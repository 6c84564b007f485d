-- uses: mart_nulls, mart_keys
SELECT mart AS model, column_name, 'not_null' AS rule, nulls AS failures
FROM mart_nulls
WHERE column_name NOT IN ('country', 'target_currency', 'yoy_change_pct',
                          'rolling_30d_annualized_volatility_pct')
  AND column_name NOT LIKE '%correlation' AND (mart <> 'annual_summary' OR column_name = 'year')
UNION ALL
SELECT mart, key_columns, 'unique', count(series)
FROM (VALUES ('purchasing_power', 'country,year'), ('real_savings_return', 'country,year'),
             ('returns_comparison', 'country,price_date'),
             ('fx_volatility', 'base_currency,target_currency,rate_date'),
             ('gold_local_price', 'country,price_date'), ('index_drawdown', 'country,index_date'),
             ('annual_summary', 'country,year')) keyed (mart, key_columns)
LEFT JOIN (SELECT * FROM mart_keys GROUP BY ALL HAVING count(*) > 1) USING (mart)
GROUP BY mart, key_columns
UNION ALL
SELECT 'fx_history', 'base_currency', 'accepted_values', count(*)
FROM fx_history WHERE base_currency NOT IN ('USD', 'GBP', 'EUR')
UNION ALL
SELECT 'real_savings_return', 'real_return_flag', 'accepted_values', count(*)
FROM real_savings_return
WHERE real_return_flag NOT IN ('positive_real_return', 'negative_real_return')
UNION ALL
SELECT 'index_drawdown', 'drawdown_from_peak_pct', 'accepted_range', count(*)
FROM index_drawdown WHERE drawdown_from_peak_pct > 0
UNION ALL
SELECT 'asset_correlation',
       unnest(['usd_gold_correlation', 'usd_asi_correlation', 'gold_asi_correlation']),
       'accepted_range',
       unnest([count(*) FILTER (abs(usd_gold_correlation) > 1),
               count(*) FILTER (abs(usd_asi_correlation) > 1),
               count(*) FILTER (abs(gold_asi_correlation) > 1)])
FROM asset_correlation
