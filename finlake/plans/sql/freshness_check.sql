-- Age in hours of the newest successful load per endpoint on 2026-07-01.
WITH judged AS (
    SELECT *, CASE WHEN ok AND body IS NOT NULL AND json_valid(body) THEN
                  json_type(body) = 'OBJECT' AND coalesce(json_extract(body, '$.Success') <> 'false'::JSON, true)
              ELSE false END AS succeeded
    FROM api_responses
), newest AS (
    SELECT endpoint, max(fetched_at) FILTER (WHERE succeeded) AS newest FROM judged GROUP BY endpoint
)
SELECT endpoint, newest, epoch(TIMESTAMPTZ '2026-07-01 00:00:00+00' - newest) / 3600.0 AS age_hours,
       coalesce(epoch(TIMESTAMPTZ '2026-07-01 00:00:00+00' - newest) / 3600.0 <= 24, false) AS fresh
FROM newest
