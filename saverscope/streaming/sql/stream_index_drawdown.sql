-- uses: index_drawdown
SELECT country, max(index_date) AS latest_date, arg_max(asi_value, index_date) AS latest_value,
       max(asi_value) AS peak_value, arg_max(drawdown_from_peak_pct, index_date) AS drawdown_pct,
       min(drawdown_from_peak_pct) AS max_drawdown_pct, count(*) AS observations
FROM index_drawdown GROUP BY country
