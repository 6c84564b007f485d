-- uses: accepted_requests, gold_local_price
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY price_date)::INT AS row_no,
       country, price_date, m.gold_close_usd::DOUBLE AS gold_close_usd,
       m.usd_rate::DOUBLE AS usd_rate, gold_price_per_oz, gold_price_per_gram
FROM accepted_requests JOIN gold_local_price m USING (country)
WHERE route = 'gold_local_price' AND price_date BETWEEN start_date AND end_date
QUALIFY row_no <= row_limit
