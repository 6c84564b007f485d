-- uses: accepted_requests, index_drawdown
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY index_date)::INT AS row_no,
       country, index_date, m.asi_value::DOUBLE AS asi_value,
       m.running_peak_to_date::DOUBLE AS running_peak_to_date, drawdown_from_peak_pct
FROM accepted_requests JOIN index_drawdown m USING (country)
WHERE route = 'index_drawdown' AND index_date BETWEEN start_date AND end_date
QUALIFY row_no <= row_limit
