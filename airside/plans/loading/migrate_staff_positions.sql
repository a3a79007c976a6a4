WITH positions(old_id, new_id, position_name) AS (VALUES (1, 1, 'pilot'), (2, 3, 'mechanic'), (3, 2, 'dispatcher')),
assigned AS (SELECT dispatcher_id AS employee_id, count(*) AS requests FROM ${assign_dispatchers} GROUP BY ALL)
SELECT employee_id, new_id AS position_id, position_name, all_accompaniment, total_checks,
       ifnull(requests, 0) AS assignments
FROM employee
LEFT JOIN positions ON old_id = employee.position_id
LEFT JOIN ${dispatcher_workload} USING (employee_id)
LEFT JOIN ${mechanic_performance} USING (employee_id)
LEFT JOIN assigned USING (employee_id)
