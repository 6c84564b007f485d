-- uses: accepted_requests
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY price_date)::INT AS row_no,
       price_date, close_usd::DOUBLE AS close_usd
FROM accepted_requests JOIN gold_prices ON price_date BETWEEN start_date AND end_date
WHERE route = 'gold_range'
QUALIFY row_no <= row_limit
