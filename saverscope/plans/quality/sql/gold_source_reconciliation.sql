-- uses: winning_observations
WITH closes AS (
    SELECT feed, period::DATE AS price_date, value::DECIMAL(10, 2) AS close
    FROM winning_observations WHERE feed IN ('gold_csv', 'gold_daily')
)
SELECT price_date, close_usd AS stored_close, csv.close AS csv_close, quote.close AS quote_close,
       (greatest(stored_close, csv_close, quote_close)
        - least(stored_close, csv_close, quote_close))::DECIMAL(14, 2) AS spread,
       CASE WHEN list_count([stored_close, csv_close, quote_close]) = 1 THEN 'single'
            WHEN spread = 0 THEN 'agree' ELSE 'differ' END AS verdict
FROM gold_prices
FULL JOIN (SELECT * FROM closes WHERE feed = 'gold_csv') csv USING (price_date)
FULL JOIN (SELECT * FROM closes WHERE feed = 'gold_daily') quote USING (price_date)
