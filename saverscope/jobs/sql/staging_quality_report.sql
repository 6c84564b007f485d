-- uses: staging_series
WITH rules (table_name, column_name, rule) AS (
    VALUES ('exchange_rates', 'id', 'unique'), ('exchange_rates', 'id', 'not_null'),
           ('exchange_rates', 'rate', 'not_null'), ('exchange_rates', 'rate_date', 'not_null'),
           ('exchange_rates', 'base_currency', 'accepted_values'),
           ('gold_prices', 'id', 'unique'), ('gold_prices', 'id', 'not_null'),
           ('gold_prices', 'gold_close_usd', 'not_null'),
           ('gold_prices', 'source', 'accepted_values'),
           ('index_levels', 'id', 'unique'), ('index_levels', 'id', 'not_null'),
           ('index_levels', 'asi_value', 'not_null'), ('index_levels', 'index_date', 'not_null'),
           ('index_levels', 'country,index_date', 'unique'),
           ('inflation', 'id', 'unique'), ('inflation', 'id', 'not_null'),
           ('inflation', 'inflation_rate_pct', 'not_null'),
           ('interest_rates', 'id', 'unique'), ('interest_rates', 'id', 'not_null'),
           ('interest_rates', 'deposit_rate_pct', 'not_null')
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY table_name, id) AS id_use,
           row_number() OVER (PARTITION BY table_name, series, base, period) AS key_use
    FROM staging_series
)
SELECT 'stg_' || table_name AS model, column_name, rule,
       count(id_use) FILTER (
           CASE WHEN rule = 'unique' THEN if(column_name = 'id', id_use, key_use) = 2
                WHEN column_name = 'base_currency' THEN base NOT IN ('USD', 'GBP', 'EUR')
                WHEN column_name = 'source' THEN source NOT IN ('stooq', 'goldapi')
                WHEN column_name = 'id' THEN id IS NULL
                WHEN column_name LIKE '%date' THEN period IS NULL
                ELSE value IS NULL END
       ) AS failures
FROM rules LEFT JOIN numbered USING (table_name)
GROUP BY ALL
