-- uses: validate_requests, lookup_fx_latest, lookup_fx_range, lookup_gold_latest
-- uses: lookup_gold_range, lookup_index_latest, lookup_index_range, lookup_inflation_latest
-- uses: lookup_inflation_range, lookup_interest_latest, lookup_interest_range
-- uses: lookup_purchasing_power, lookup_real_savings_return, lookup_returns_comparison
-- uses: lookup_fx_volatility, lookup_gold_local_price, lookup_index_drawdown
-- uses: lookup_annual_summary, lookup_asset_correlation
WITH served AS (
    SELECT request_id, unnest(range(5)) FROM lookup_requests WHERE route = 'indicators'
    UNION ALL SELECT request_id, 0 FROM lookup_fx_latest
    UNION ALL SELECT request_id, 0 FROM lookup_fx_range
    UNION ALL SELECT request_id, 0 FROM lookup_gold_latest
    UNION ALL SELECT request_id, 0 FROM lookup_gold_range
    UNION ALL SELECT request_id, 0 FROM lookup_index_latest
    UNION ALL SELECT request_id, 0 FROM lookup_index_range
    UNION ALL SELECT request_id, 0 FROM lookup_inflation_latest
    UNION ALL SELECT request_id, 0 FROM lookup_inflation_range
    UNION ALL SELECT request_id, 0 FROM lookup_interest_latest
    UNION ALL SELECT request_id, 0 FROM lookup_interest_range
    UNION ALL SELECT request_id, 0 FROM lookup_purchasing_power
    UNION ALL SELECT request_id, 0 FROM lookup_real_savings_return
    UNION ALL SELECT request_id, 0 FROM lookup_returns_comparison
    UNION ALL SELECT request_id, 0 FROM lookup_fx_volatility
    UNION ALL SELECT request_id, 0 FROM lookup_gold_local_price
    UNION ALL SELECT request_id, 0 FROM lookup_index_drawdown
    UNION ALL SELECT request_id, 0 FROM lookup_annual_summary
    UNION ALL SELECT request_id, 0 FROM lookup_asset_correlation
)
SELECT v.request_id, route, count(served.request_id) AS rows_served,
       if(v.status = 200 AND rows_served = 0, 'not_found', v.verdict) AS verdict,
       if(v.status = 200 AND rows_served = 0, 404, v.status) AS status
FROM validate_requests v LEFT JOIN served USING (request_id)
GROUP BY v.request_id, route, v.verdict, v.status
