-- uses: mart_nulls, mart_keys
SELECT mart, count(series) AS row_count, count(DISTINCT series) AS series_count, null_cells
FROM (SELECT mart, sum(nulls)::BIGINT AS null_cells FROM mart_nulls GROUP BY mart)
LEFT JOIN mart_keys USING (mart)
GROUP BY ALL
