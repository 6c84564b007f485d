-- uses: accepted_requests, real_savings_return
SELECT request_id, country, year, m.inflation_rate_pct::DOUBLE AS inflation_rate_pct,
       m.deposit_rate_pct::DOUBLE AS deposit_rate_pct, approx_real_return_pct,
       fisher_real_return_pct, real_return_flag
FROM accepted_requests JOIN real_savings_return m USING (country)
WHERE route = 'real_savings_return'
