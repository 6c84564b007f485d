WITH typed AS (
    SELECT *, route IN ('fx_range', 'gold_range', 'index_range') AS needs_dates,
           needs_dates OR route IN ('returns_comparison', 'fx_volatility', 'gold_local_price',
                                    'index_drawdown') AS takes_dates,
           route IN ('fx_range', 'fx_latest', 'fx_volatility') AS takes_base,
           route IN ('inflation_range', 'interest_range', 'purchasing_power', 'annual_summary')
               AS takes_years,
           route IN ('gold_latest', 'index_latest', 'inflation_latest', 'interest_latest',
                     'real_savings_return', 'asset_correlation', 'indicators') AS takes_nothing
    FROM lookup_requests
)
SELECT request_id, route,
       CASE WHEN NOT (takes_dates OR takes_base OR takes_years OR takes_nothing)
                 THEN 'unknown_route'
            WHEN needs_dates AND (start_date IS NULL OR end_date IS NULL)
                 OR route = 'fx_range' AND base IS NULL THEN 'missing_parameter'
            WHEN takes_dates AND (row_limit < 1 OR row_limit > 5000) THEN 'bad_limit'
            WHEN takes_base AND upper(base) NOT IN ('USD', 'GBP', 'EUR') THEN 'bad_base'
            WHEN takes_dates AND start_date > end_date OR takes_years AND start_year > end_year
                 THEN 'reversed_range'
            ELSE 'accepted' END AS verdict,
       CASE WHEN verdict = 'accepted' THEN 200 WHEN verdict = 'unknown_route' THEN 404
            WHEN verdict IN ('missing_parameter', 'bad_limit') THEN 422 ELSE 400 END AS status
FROM typed
