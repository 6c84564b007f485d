-- uses: accepted_requests, returns_comparison
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY price_date)::INT AS row_no,
       country, price_date, m.usd_rate::DOUBLE AS usd_rate,
       m.gold_close_usd::DOUBLE AS gold_close_usd, m.asi_value::DOUBLE AS asi_value, usd_position,
       gold_position, index_position
FROM accepted_requests JOIN returns_comparison m USING (country)
WHERE route = 'returns_comparison' AND price_date BETWEEN start_date AND end_date
QUALIFY row_no <= row_limit
