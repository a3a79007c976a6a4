SELECT * FROM ${repeated_values: airport, airport_id, airport_id, primary_key}
UNION ALL ${repeated_values: runway, strip_id, strip_id, primary_key}
UNION ALL ${repeated_values: plane, plane_id, plane_id, primary_key}
UNION ALL ${repeated_values: employee, employee_id, employee_id, primary_key}
UNION ALL ${repeated_values: flight, code_flight, code_flight, primary_key}
UNION ALL ${repeated_values: status_log, note_id, note_id, primary_key}
UNION ALL ${repeated_values: mechanical_check, check_id, check_id, primary_key}
UNION ALL ${repeated_values: strip_log, note_number, note_number, primary_key}
UNION ALL ${repeated_values: dispatcher_responsibility, responsibility_id, responsibility_id, primary_key}
UNION ALL ${repeated_values: plane_update, seq, seq, primary_key}
UNION ALL ${repeated_values: ops_request, request_id, request_id, primary_key}
UNION ALL ${repeated_values: booking, line_id, line_id, primary_key}
UNION ALL ${repeated_values: booking, line_id, ticket_code, ticket_code}
UNION ALL ${repeated_values: booking, line_id, passport, passport}
UNION ALL
SELECT 'plane_update', 'position_key', min(seq), count(*)
FROM plane_update WHERE coordinates IS NOT NULL GROUP BY event_time, coordinates HAVING count(*) > 1
