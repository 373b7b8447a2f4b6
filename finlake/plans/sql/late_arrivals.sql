-- Responses fetched more than 30 days after the period they cover.
WITH dated AS (
    SELECT *, regexp_extract(parameter_key, '([^_]*)$', 1) AS suffix FROM api_responses
), periods AS (
    SELECT *, CASE
        WHEN regexp_full_match(suffix, '[0-9]{8}') THEN CAST(try_strptime(suffix, '%Y%m%d') AS DATE)
        WHEN contains(parameter_key, '_') AND regexp_full_match(suffix, '[0-9]{6}') THEN CAST(try_strptime(suffix || '01', '%Y%m%d') AS DATE)
    END AS period_date
    FROM dated
)
SELECT response_id, endpoint, parameter_key, period_date,
       CAST(date_diff('day', period_date, CAST(fetched_at AS DATE)) AS INTEGER) AS days_late
FROM periods
WHERE period_date IS NOT NULL AND date_diff('day', period_date, CAST(fetched_at AS DATE)) > 30
