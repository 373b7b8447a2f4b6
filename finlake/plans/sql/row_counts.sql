-- Records per endpoint (0 when none) and a total row.
WITH parsed AS (
    SELECT endpoint, body,
           CASE WHEN ok AND body IS NOT NULL AND json_valid(body) THEN
               json_type(body) = 'OBJECT' AND coalesce(json_extract(body, '$.Success') <> 'false'::JSON, true)
           ELSE false END AS succeeded
    FROM api_responses
), counted AS (
    SELECT endpoint, CASE WHEN NOT succeeded THEN 0
                          WHEN json_type(body, '$.Data') = 'ARRAY' THEN json_array_length(body, '$.Data')
                          WHEN json_type(body, '$.Data') = 'OBJECT' THEN 1 ELSE 0 END AS n
    FROM parsed
), per_endpoint AS (
    SELECT endpoint, CAST(sum(n) AS BIGINT) AS records FROM counted GROUP BY endpoint
)
SELECT endpoint, records, false AS is_total FROM per_endpoint
UNION ALL
SELECT NULL, CAST(coalesce(sum(records), 0) AS BIGINT), true FROM per_endpoint
