-- uses: accepted_requests, asset_correlation
SELECT request_id, country, usd_gold_correlation, usd_asi_correlation, gold_asi_correlation,
       months_used
FROM accepted_requests JOIN asset_correlation m USING (country)
WHERE route = 'asset_correlation'
