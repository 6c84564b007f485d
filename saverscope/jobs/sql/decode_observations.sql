-- uses: typed_entries, validate_responses
SELECT * FROM typed_entries
WHERE response_id IN (SELECT response_id FROM validate_responses WHERE outcome = 'accepted')
