-- uses: validate_responses
WITH faults AS (
    SELECT response_id,
           CASE WHEN bool_or(series IS NULL OR base IS NULL) THEN 'missing_code'
                WHEN bool_or(length(series) > 10 OR length(base) > 3) THEN 'code_too_long'
                WHEN bool_or(period IS NULL) THEN 'bad_period'
                WHEN bool_or(value IS NULL) THEN 'bad_value'
                ELSE 'repeated_key' END AS fault
    FROM typed_entries GROUP BY response_id
)
SELECT feed, outcome,
       CASE WHEN outcome = 'unknown_feed' THEN outcome
            WHEN outcome = 'failed' THEN if(status IS NULL, 'timeout', 'http_error')
            ELSE coalesce(fault, 'malformed_body') END AS reason,
       count(*) AS responses, min(fetched_at) AS first_fetched_at,
       max(fetched_at) AS last_fetched_at, max(response_id) AS example_response_id
FROM validate_responses
JOIN response_entries USING (response_id, feed)
LEFT JOIN faults USING (response_id)
WHERE outcome NOT IN ('accepted', 'empty')
GROUP BY ALL
