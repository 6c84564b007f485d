-- uses: staging_series
WITH counted AS (
    SELECT *, 'stg_' || table_name AS model,
           count(id) OVER (PARTITION BY table_name, id) AS id_uses,
           count(period) OVER (PARTITION BY table_name, series, period) AS key_uses
    FROM staging_series
)
SELECT model, 'id' AS column_name, 'unique' AS rule, id FROM counted WHERE id_uses > 1
UNION ALL SELECT model, 'id', 'not_null', id FROM counted WHERE id IS NULL
UNION ALL SELECT model, 'country,index_date', 'unique', id FROM counted
          WHERE table_name = 'index_levels' AND key_uses > 1
UNION ALL SELECT model, 'rate_date', 'not_null', id FROM counted
          WHERE table_name = 'exchange_rates' AND period IS NULL
UNION ALL SELECT model, 'index_date', 'not_null', id FROM counted
          WHERE table_name = 'index_levels' AND period IS NULL
UNION ALL SELECT model, 'base_currency', 'accepted_values', id FROM counted
          WHERE table_name = 'exchange_rates' AND base NOT IN ('USD', 'GBP', 'EUR')
UNION ALL SELECT model, 'source', 'accepted_values', id FROM counted
          WHERE source NOT IN ('stooq', 'goldapi')
