-- uses: accepted_requests
SELECT request_id, base_currency, target_currency, rate::DOUBLE AS rate, rate_date
FROM accepted_requests
JOIN (SELECT DISTINCT ON (base_currency, target_currency) * FROM exchange_rates
      ORDER BY rate_date DESC) USING (target_currency)
WHERE route = 'fx_latest' AND coalesce(base, base_currency) = base_currency
