-- uses: accepted_requests, purchasing_power
SELECT request_id, country, year, m.inflation_rate_pct::DOUBLE AS inflation_rate_pct,
       cumulative_inflation_factor, real_value_of_1m
FROM accepted_requests JOIN purchasing_power m USING (country)
WHERE route = 'purchasing_power' AND year BETWEEN start_year AND end_year
