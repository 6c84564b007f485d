-- uses: scheduled_responses as feed_responses, merged_exchange_rates as exchange_rates
-- uses: merged_gold_prices as gold_prices, merged_index_levels as index_levels
-- uses: merged_inflation as inflation, merged_interest_rates as interest_rates
-- uses: staging_quality_report, mart_quality_report, staging_series, mart_keys
SELECT report.*, coalesce(size, 0) AS model_rows
FROM (SELECT * FROM staging_quality_report UNION ALL SELECT * FROM mart_quality_report) report
LEFT JOIN (SELECT mart AS model, count(*) AS size FROM mart_keys GROUP BY ALL
           UNION ALL
           SELECT 'stg_' || table_name, count(*) FROM staging_series GROUP BY ALL) USING (model)
