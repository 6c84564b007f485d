SELECT DISTINCT ON (base_currency, target_currency)
       base_currency, target_currency, rate, rate_date, fetched_at, quote_id
FROM fx_quotes
WHERE rate IS NOT NULL AND rate_date <= fetched_at::DATE
ORDER BY rate_date DESC, fetched_at DESC, quote_id DESC
