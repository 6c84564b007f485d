-- uses: accepted_requests
SELECT request_id, country, year, m.inflation::DOUBLE AS inflation_rate_pct
FROM accepted_requests JOIN inflation m USING (country)
WHERE route = 'inflation_range' AND year BETWEEN start_year AND end_year
