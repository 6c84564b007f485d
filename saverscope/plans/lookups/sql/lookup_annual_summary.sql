-- uses: accepted_requests, annual_summary
SELECT request_id, country, year, m.inflation_rate_pct::DOUBLE AS inflation_rate_pct,
       m.deposit_rate_pct::DOUBLE AS deposit_rate_pct,
       m.year_end_usd_rate::DOUBLE AS year_end_usd_rate, depreciation_yoy_pct,
       m.year_end_gold_usd::DOUBLE AS year_end_gold_usd, gold_return_yoy_pct,
       m.year_end_asi::DOUBLE AS year_end_asi, asi_return_yoy_pct
FROM accepted_requests JOIN annual_summary m USING (country)
WHERE route = 'annual_summary' AND year BETWEEN start_year AND end_year
