-- uses: loadable_quotes
WITH delivered AS (
    SELECT base_currency, target_currency, rate_date,
           last(rate ORDER BY fetched_at, quote_id) AS rate, max(fetched_at) AS fetched_at,
           coalesce(first(source ORDER BY fetched_at, quote_id), 'frankfurter') AS source
    FROM loadable_quotes GROUP BY ALL
)
SELECT base_currency, target_currency, rate_date, coalesce(d.rate, s.rate) AS rate,
       if(s.id IS NULL, d.source, s.source) AS source,
       coalesce(d.fetched_at, s.loaded_at) AS loaded_at,
       CASE WHEN s.id IS NULL THEN 'inserted' WHEN d.rate IS NULL THEN 'untouched'
            ELSE 'updated' END AS merge_action
FROM exchange_rates s FULL JOIN delivered d USING (base_currency, target_currency, rate_date)
