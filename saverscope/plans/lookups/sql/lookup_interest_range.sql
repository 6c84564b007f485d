-- uses: accepted_requests
SELECT request_id, country, year, rate_type, m.rate_pct::DOUBLE AS rate_pct
FROM accepted_requests JOIN interest_rates m USING (country)
WHERE route = 'interest_range' AND year BETWEEN start_year AND end_year
