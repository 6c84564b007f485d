SELECT request_id, price_date, close_usd::DOUBLE AS close_usd
FROM lookup_requests
JOIN gold_prices ON price_date = (SELECT max(price_date) FROM gold_prices)
WHERE route = 'gold_latest'
