WITH requests AS (
    SELECT DISTINCT request_id, requested_at, replace(kind, 'delete_', '') AS table_name,
           if(kind = 'delete_plane', plane_id, employee_id) AS row_key
    FROM ops_request
    WHERE kind IN ('delete_plane', 'delete_employee')
), referrers AS (
    SELECT 'plane' AS table_name, plane_id AS row_key FROM flight
    UNION ALL SELECT 'plane', plane_id FROM status_log
    UNION ALL SELECT 'plane', plane_id FROM mechanical_check
    UNION ALL SELECT 'plane', plane_id FROM strip_log
    UNION ALL SELECT 'plane', plane_id FROM dispatcher_responsibility
    UNION ALL SELECT 'employee', employee_id FROM flight
    UNION ALL SELECT 'employee', employee_id FROM status_log
    UNION ALL SELECT 'employee', dispatcher_id FROM dispatcher_responsibility
), stored AS (
    SELECT table_name, row_key, count(referrers.row_key) AS blockers
    FROM (SELECT 'plane' AS table_name, plane_id AS row_key FROM plane
          UNION ALL SELECT 'employee', employee_id FROM employee)
    LEFT JOIN referrers USING (table_name, row_key)
    GROUP BY ALL
)
SELECT request_id, table_name, row_key,
       CASE WHEN blockers IS NULL THEN 'not_found'
            WHEN blockers > 0 THEN 'blocked'
            WHEN row_number() OVER (PARTITION BY table_name, row_key ORDER BY requested_at, request_id) > 1
                THEN 'not_found'
            ELSE 'deleted' END AS outcome,
       ifnull(blockers, 0) AS blocking_rows
FROM requests LEFT JOIN stored USING (table_name, row_key)
