-- Archive partitions older than two months on 2026-08-15, with their size.
SELECT CAST(fetched_at AS DATE) AS ingest_date, count(*) AS responses, CAST(coalesce(sum(length(body)), 0) AS BIGINT) AS bytes_body
FROM api_responses WHERE CAST(fetched_at AS DATE) < DATE '2026-06-15' GROUP BY 1
