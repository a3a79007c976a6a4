WITH airports AS (
    SELECT airport_id FROM airport
), runways AS (
    SELECT strip_id FROM runway WHERE status IN ('free', 'busy') AND ${null_or_among: airport_id, airports}
), planes AS (
    SELECT plane_id FROM plane WHERE plane_state IN ${plane_states} AND ${null_or_among: base_airport_id, airports}
), employees AS (
    SELECT employee_id FROM employee
    WHERE ifnull(position_id BETWEEN 1 AND 3, true) AND ${null_or_among: airport_id, airports}
), flights AS (
    SELECT code_flight FROM flight
    WHERE ${null_or_among: plane_id, planes} AND ${null_or_among: employee_id, employees}
      AND ${null_or_among: strip_take_off_id, runways} AND ${null_or_among: strip_landing_id, runways}
      AND ${null_or_among: take_off_airport_id, airports} AND ${null_or_among: landing_airport_id, airports}
), entries AS (
    SELECT note_id FROM status_log
    WHERE status IN ${plane_states}
      AND ${null_or_among: plane_id, planes} AND ${null_or_among: employee_id, employees}
), checks AS (
    SELECT check_id FROM mechanical_check
    WHERE ${null_or_among: plane_id, planes} AND ${null_or_among: note_id, entries}
), holds AS (
    SELECT note_number FROM strip_log
    WHERE ${null_or_among: plane_id, planes} AND ${null_or_among: strip_id, runways}
      AND ${null_or_among: airport_id, airports}
), duties AS (
    SELECT responsibility_id FROM dispatcher_responsibility
    WHERE ${null_or_among: dispatcher_id, employees} AND ${null_or_among: plane_id, planes}
      AND ${null_or_among: airport_id, airports}
)
SELECT * FROM ${load_counts: airport, airports}
UNION ALL ${load_counts: runway, runways}
UNION ALL ${load_counts: plane, planes}
UNION ALL ${load_counts: employee, employees}
UNION ALL ${load_counts: flight, flights}
UNION ALL ${load_counts: status_log, entries}
UNION ALL ${load_counts: mechanical_check, checks}
UNION ALL ${load_counts: strip_log, holds}
UNION ALL ${load_counts: dispatcher_responsibility, duties}
