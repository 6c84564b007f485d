-- uses: response_entries
-- One row per entry; a period or value that its table cannot store is null.
SELECT response_id, feed, e.series, base,
       CASE WHEN feed NOT IN ('inflation', 'deposit')
                 THEN try_cast(regexp_extract(e.period, '^\d{4}-\d\d-\d\d$') AS DATE)::VARCHAR
            ELSE try_cast(regexp_extract(trim(e.period), '^[+-]?\d+$') AS INT)::VARCHAR
       END AS period,
       CASE WHEN feed LIKE 'fx%' THEN try_cast(e.value AS DECIMAL(18, 6))::DECIMAL(26, 14)
            WHEN feed LIKE 'gold%' THEN try_cast(e.value AS DECIMAL(10, 2))
            WHEN feed LIKE 'index%' THEN try_cast(e.value AS DECIMAL(14, 2))
            ELSE try_cast(e.value AS DECIMAL(18, 14))
       END AS value,
       fetched_at
FROM (SELECT *, unnest(entries) AS e FROM response_entries)
