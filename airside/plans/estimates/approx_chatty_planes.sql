SELECT plane_id, count(*) AS est_reports, (sum(count(*)) OVER ())::BIGINT AS total_reports
FROM plane_update
WHERE plane_id IS NOT NULL
GROUP BY plane_id
QUALIFY 100 * est_reports >= total_reports
