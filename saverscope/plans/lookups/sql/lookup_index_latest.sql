-- uses: accepted_requests
SELECT request_id, country, index_date, m.asi_value::DOUBLE AS asi_value
FROM accepted_requests
JOIN (SELECT DISTINCT ON (country) * FROM index_levels ORDER BY index_date DESC) m
USING (country)
WHERE route = 'index_latest'
