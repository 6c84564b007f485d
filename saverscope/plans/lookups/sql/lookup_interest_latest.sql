-- uses: accepted_requests
SELECT request_id, country, year, rate_type, m.rate_pct::DOUBLE AS rate_pct
FROM accepted_requests
JOIN (SELECT DISTINCT ON (country) * FROM interest_rates ORDER BY year DESC, rate_type) m
USING (country)
WHERE route = 'interest_latest'
