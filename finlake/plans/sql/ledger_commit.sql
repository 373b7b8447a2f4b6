-- One ledger row per endpoint and period key with a successful response.
WITH parsed AS (
    SELECT endpoint, parameter_key,
           CASE WHEN ok AND body IS NOT NULL AND json_valid(body) THEN
               json_type(body) = 'OBJECT' AND coalesce(json_extract(body, '$.Success') <> 'false'::JSON, true)
           ELSE false END AS succeeded
    FROM api_responses
)
SELECT DISTINCT endpoint, parameter_key, parameter_key AS last_value,
       TIMESTAMP '2026-07-01 03:00:00' AS last_success, TIMESTAMP '2026-07-01 03:00:00' AS created_at
FROM parsed WHERE succeeded AND parameter_key IS NOT NULL
