-- The first request per endpoint and period key in fetch order.
SELECT endpoint, parameter_key, response_id, fetched_at FROM (
    SELECT *, row_number() OVER (PARTITION BY endpoint, parameter_key ORDER BY fetched_at, response_id) AS rn FROM api_responses
) WHERE rn = 1
