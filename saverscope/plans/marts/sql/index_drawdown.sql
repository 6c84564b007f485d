-- uses: clean_index
SELECT country, index_date, asi_value, running_peak_to_date,
       -((20000 * (peak - units) + peak) // (2 * peak)) / 100 AS drawdown_from_peak_pct
FROM (SELECT *, max(asi_value) OVER history AS running_peak_to_date, max(units) OVER history AS peak
      FROM clean_index WINDOW history AS (PARTITION BY country ORDER BY index_date))
