SELECT responsibility_id, actual_landing_time AS end_time, code_flight,
       CASE WHEN code_flight IS NULL THEN 'no_movement' ELSE 'closed' END AS outcome
FROM dispatcher_responsibility r LEFT JOIN flight f ON f.plane_id = r.plane_id AND actual_landing_time >= start_time
WHERE r.end_time IS NULL
QUALIFY row_number() OVER (PARTITION BY responsibility_id ORDER BY actual_landing_time, code_flight) = 1
