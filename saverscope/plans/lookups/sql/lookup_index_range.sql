-- uses: accepted_requests
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY index_date)::INT AS row_no,
       country, index_date, m.asi_value::DOUBLE AS asi_value
FROM accepted_requests JOIN index_levels m USING (country)
WHERE route = 'index_range' AND index_date BETWEEN start_date AND end_date
QUALIFY row_no <= row_limit
