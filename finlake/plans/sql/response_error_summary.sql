-- Failures per endpoint and kind, with the retry effort spent on them.
WITH kinds AS (
    SELECT *, CASE
        WHEN NOT ok AND http_status IS NULL THEN 'timeout'
        WHEN NOT ok THEN 'http_' || http_status
        WHEN body IS NULL OR NOT json_valid(body) THEN 'not_json'
        WHEN json_type(body) = 'OBJECT' AND json_extract(body, '$.Success') = 'false'::JSON THEN 'refused'
    END AS failure
    FROM api_responses
)
SELECT endpoint, failure, count(*) AS responses, CAST(sum(attempts) AS BIGINT) AS attempts, max(attempts) AS max_attempts
FROM kinds WHERE failure IS NOT NULL GROUP BY endpoint, failure
