SELECT * FROM ${dangling_references: runway, strip_id, airport_id, airport, airport_id}
UNION ${dangling_references: plane, plane_id, base_airport_id, airport, airport_id}
UNION ${dangling_references: employee, employee_id, airport_id, airport, airport_id}
UNION SELECT 'employee', 'position_id', employee_id, position_id FROM employee WHERE position_id NOT IN (1, 2, 3)
UNION ${dangling_references: flight, code_flight, plane_id, plane, plane_id}
UNION ${dangling_references: flight, code_flight, employee_id, employee, employee_id}
UNION ${dangling_references: flight, code_flight, strip_take_off_id, runway, strip_id}
UNION ${dangling_references: flight, code_flight, strip_landing_id, runway, strip_id}
UNION ${dangling_references: flight, code_flight, take_off_airport_id, airport, airport_id}
UNION ${dangling_references: flight, code_flight, landing_airport_id, airport, airport_id}
UNION ${dangling_references: status_log, note_id, plane_id, plane, plane_id}
UNION ${dangling_references: status_log, note_id, employee_id, employee, employee_id}
UNION ${dangling_references: mechanical_check, check_id, plane_id, plane, plane_id}
UNION ${dangling_references: mechanical_check, check_id, note_id, status_log, note_id}
UNION ${dangling_references: strip_log, note_number, plane_id, plane, plane_id}
UNION ${dangling_references: strip_log, note_number, strip_id, runway, strip_id}
UNION ${dangling_references: strip_log, note_number, airport_id, airport, airport_id}
UNION ${dangling_references: dispatcher_responsibility, responsibility_id, dispatcher_id, employee, employee_id}
UNION ${dangling_references: dispatcher_responsibility, responsibility_id, plane_id, plane, plane_id}
UNION ${dangling_references: dispatcher_responsibility, responsibility_id, airport_id, airport, airport_id}
UNION ${dangling_references: plane_update, seq, plane_id, plane, plane_id}
UNION ${dangling_references: ops_request, request_id, plane_id, plane, plane_id}
UNION ${dangling_references: ops_request, request_id, airport_id, airport, airport_id}
UNION ${dangling_references: ops_request, request_id, strip_id, runway, strip_id}
UNION ${dangling_references: ops_request, request_id, employee_id, employee, employee_id}
UNION ${dangling_references: booking, line_id, code_flight, flight, code_flight}
