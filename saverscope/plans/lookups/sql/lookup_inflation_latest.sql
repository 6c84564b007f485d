-- uses: accepted_requests
SELECT request_id, country, year, m.inflation::DOUBLE AS inflation_rate_pct
FROM accepted_requests
JOIN (SELECT DISTINCT ON (country) * FROM inflation ORDER BY year DESC) m
USING (country)
WHERE route = 'inflation_latest'
