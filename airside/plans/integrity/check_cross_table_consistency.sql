SELECT 'flight' AS table_name, 'take_off_runway' AS constraint_name, code_flight AS row_key
FROM flight JOIN runway ON strip_id = strip_take_off_id AND airport_id != take_off_airport_id
UNION ALL
SELECT 'flight', 'landing_runway', code_flight
FROM flight JOIN runway ON strip_id = strip_landing_id AND airport_id != landing_airport_id
UNION ALL
SELECT 'flight', 'time_order', code_flight FROM flight WHERE actual_landing_time < actual_take_off_time
UNION ALL
SELECT 'strip_log', 'runway_airport', note_number
FROM strip_log l JOIN runway r USING (strip_id) WHERE l.airport_id != r.airport_id
UNION ALL
SELECT 'strip_log', 'time_order', note_number FROM strip_log WHERE let_go_time < destination_time
UNION ALL
SELECT 'mechanical_check', 'entry_plane', check_id
FROM mechanical_check c JOIN status_log l USING (note_id) WHERE c.plane_id != l.plane_id
UNION ALL
SELECT 'mechanical_check', 'time_order', check_id FROM mechanical_check WHERE checking_end < checking_start
UNION ALL
SELECT 'dispatcher_responsibility', 'dispatcher_position', responsibility_id
FROM dispatcher_responsibility JOIN employee ON employee_id = dispatcher_id WHERE position_id != 3
UNION ALL
SELECT 'dispatcher_responsibility', 'dispatcher_airport', responsibility_id
FROM dispatcher_responsibility r JOIN employee e ON employee_id = dispatcher_id WHERE r.airport_id != e.airport_id
UNION ALL
SELECT 'dispatcher_responsibility', 'time_order', responsibility_id
FROM dispatcher_responsibility WHERE end_time < start_time
