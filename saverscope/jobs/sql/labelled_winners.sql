-- uses: winning_observations
SELECT * FROM winning_observations
JOIN (VALUES ('fx_range', 'exchange_rates', 'frankfurter', true),
             ('gold_csv', 'gold_prices', 'stooq', true),
             ('index_range', 'index_levels', 'ngxpulse', true),
             ('fx_daily', 'exchange_rates', 'frankfurter', false),
             ('gold_daily', 'gold_prices', 'goldapi', false),
             ('index_daily', 'index_levels', 'ngxpulse', false),
             ('inflation', 'inflation', 'worldbank', false),
             ('deposit', 'interest_rates', 'worldbank', false))
     feeds (feed, table_name, source, is_history) USING (feed)
