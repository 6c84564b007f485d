-- uses: winning_observations
SELECT table_name, series, base, period, value, source, fetched_at AS loaded_at
FROM winning_observations
JOIN (VALUES ('fx_range', 'exchange_rates', 'frankfurter'),
             ('gold_csv', 'gold_prices', 'stooq'),
             ('index_range', 'index_levels', 'ngxpulse'),
             ('inflation', 'inflation', 'worldbank'),
             ('deposit', 'interest_rates', 'worldbank')) loads (feed, table_name, source)
USING (feed)
