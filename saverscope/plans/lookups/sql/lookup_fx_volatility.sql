-- uses: accepted_requests, fx_volatility
SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY base_currency, rate_date)::INT AS row_no,
       base_currency, target_currency, rate_date, m.rate::DOUBLE AS rate,
       rolling_30d_annualized_volatility_pct
FROM accepted_requests JOIN fx_volatility m USING (target_currency)
WHERE route = 'fx_volatility' AND rate_date BETWEEN start_date AND end_date
  AND coalesce(base, base_currency) = base_currency
QUALIFY row_no <= row_limit
