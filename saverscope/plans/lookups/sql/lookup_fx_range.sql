-- uses: accepted_requests
SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY base_currency, rate_date)::INT AS row_no,
       base_currency, target_currency, m.rate::DOUBLE AS rate, rate_date
FROM accepted_requests JOIN exchange_rates m USING (target_currency)
WHERE route = 'fx_range' AND rate_date BETWEEN start_date AND end_date
  AND coalesce(base, base_currency) = base_currency
QUALIFY row_no <= row_limit
