SELECT feed, date_trunc('hour', fetched_at) AS window_start, count(*) AS responses,
       count(*) FILTER (status = 200) AS ok_count,
       count(*) FILTER (status IS NULL) AS timeout_count,
       count(*) FILTER (status <> 200) AS error_count,
       count(*) FILTER (status = 200 AND coalesce(length(body), 0) = 0) AS blank_count,
       max(fetched_at) FILTER (status = 200) AS last_ok_at
FROM (SELECT DISTINCT * FROM feed_responses)
GROUP BY ALL
