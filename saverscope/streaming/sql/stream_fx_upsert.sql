-- uses: upsert_fx_quotes, loadable_quotes
SELECT base_currency, target_currency, rate_date, u.rate, loaded_at, quote_id
FROM upsert_fx_quotes u
LEFT JOIN (SELECT DISTINCT ON (base_currency, target_currency, rate_date) *
           FROM loadable_quotes ORDER BY fetched_at DESC, quote_id DESC)
USING (base_currency, target_currency, rate_date)
