WITH staffed AS (
    SELECT *, (SELECT count(*) FROM employee e WHERE e.position_id = l.position_id) AS staff
    FROM ${standard_links} l
)
SELECT 'employee_position' AS table_name, position_id::VARCHAR AS row_key,
       if(staff > 0, 'blocked', 'deleted') AS outcome, staff AS blocking_rows,
       if(staff > 0, 4, 4 - count(*)) AS links_left, 0::BIGINT AS employees_affected
FROM staffed
GROUP BY position_id, staff
UNION ALL
SELECT 'duty', duty_code, 'deleted', 0, 3, staff FROM staffed
