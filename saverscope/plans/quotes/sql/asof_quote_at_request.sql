-- uses: live_quotes
WITH asked AS (
    SELECT request_id, requested_at, currency
    FROM lookup_requests r LEFT JOIN markets m ON m.country = upper(coalesce(r.country, 'NG'))
), current_quotes AS (
    SELECT DISTINCT ON (target_currency, fetched_at) *
    FROM live_quotes WHERE base_currency = 'USD' ORDER BY quote_id DESC
)
SELECT request_id, requested_at, currency, quote_id, rate, source, fetched_at
FROM asked
ASOF LEFT JOIN current_quotes ON currency = target_currency AND requested_at >= fetched_at
