-- uses: validate_responses
SELECT feed, base, quote, country, range_start, request_date, count(*) AS attempts,
       count(*) FILTER (outcome = 'failed') AS failed_attempts,
       count(*) FILTER (outcome = 'rejected') AS rejected_attempts,
       max(fetched_at) AS last_attempt_at
FROM (SELECT DISTINCT * FROM feed_responses) JOIN validate_responses USING (response_id, feed)
GROUP BY ALL
HAVING bool_and(outcome IN ('failed', 'rejected'))
