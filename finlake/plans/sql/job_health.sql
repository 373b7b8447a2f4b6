-- Runs, step outcomes, unfinished steps, rows and last success per job and day.
WITH once AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY log_id) AS copy FROM job_log) WHERE copy = 1
), rows AS (
    SELECT *, CAST(started_at AS DATE) AS day,
           CASE WHEN upper(trim(status)) = 'ERRO' THEN 'ERROR' ELSE upper(trim(status)) END AS st
    FROM once
), steps AS (
    SELECT job_name, day, run_id, table_name,
           count(*) FILTER (WHERE st = 'STARTED') AS started,
           count(*) FILTER (WHERE st IN ('SUCCESS', 'ERROR')) AS ended
    FROM rows GROUP BY ALL
)
SELECT r.job_name, r.day, count(DISTINCT r.run_id) AS runs,
       count(*) FILTER (WHERE st = 'STARTED') AS started,
       count(*) FILTER (WHERE st = 'SUCCESS') AS succeeded,
       count(*) FILTER (WHERE st = 'ERROR') AS failed,
       (SELECT count(*) FROM steps s WHERE s.job_name = r.job_name AND s.day = r.day AND s.started > 0 AND s.ended = 0) AS unfinished,
       CAST(coalesce(sum(coalesce(rows_processed, 0)) FILTER (WHERE st = 'SUCCESS'), 0) AS BIGINT) AS rows_processed,
       max(finished_at) FILTER (WHERE st = 'SUCCESS') AS last_success
FROM rows r GROUP BY r.job_name, r.day
