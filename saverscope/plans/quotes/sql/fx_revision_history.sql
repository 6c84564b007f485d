WITH instants AS (
    SELECT DISTINCT ON (base_currency, target_currency, rate_date, fetched_at) *
    FROM fx_quotes WHERE rate IS NOT NULL AND rate_date IS NOT NULL ORDER BY quote_id DESC
), changes AS (
    SELECT * FROM instants
    WINDOW day AS (PARTITION BY base_currency, target_currency, rate_date ORDER BY fetched_at)
    QUALIFY rate IS DISTINCT FROM lag(rate) OVER day
)
SELECT base_currency, target_currency, rate_date, row_number() OVER day AS version_no, rate,
       quote_id, fetched_at AS valid_from, lead(fetched_at) OVER day AS valid_to,
       valid_to IS NULL AS is_current
FROM changes
WINDOW day AS (PARTITION BY base_currency, target_currency, rate_date ORDER BY fetched_at)
