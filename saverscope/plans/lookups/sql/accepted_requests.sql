-- uses: validate_requests
-- The valid requests, with their defaults filled in and omitted bounds made wide.
SELECT request_id, r.route, upper(coalesce(r.country, 'NG')) AS country,
       currency AS target_currency, upper(base) AS base,
       coalesce(start_date, '-infinity'::DATE) AS start_date,
       coalesce(end_date, 'infinity'::DATE) AS end_date,
       coalesce(start_year, -2147483648) AS start_year, coalesce(end_year, 2147483647) AS end_year,
       coalesce(row_limit, 1000) AS row_limit
FROM lookup_requests r
JOIN validate_requests USING (request_id)
LEFT JOIN markets m ON m.country = upper(coalesce(r.country, 'NG'))
WHERE verdict = 'accepted'
