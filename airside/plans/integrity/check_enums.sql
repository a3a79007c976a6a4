SELECT 'plane' AS table_name, 'plane_state' AS constraint_name, plane_id AS row_key, plane_state AS bad_value
FROM plane WHERE plane_state NOT IN ${plane_states}
UNION SELECT 'status_log', 'status', note_id, status FROM status_log WHERE status NOT IN ${plane_states}
UNION SELECT 'plane_update', 'set_state', seq, set_state FROM plane_update WHERE set_state NOT IN ${plane_states}
UNION SELECT 'runway', 'status', strip_id, status FROM runway WHERE status NOT IN ('free', 'busy')
UNION SELECT 'ops_request', 'status', request_id, status FROM ops_request WHERE status NOT IN ('free', 'busy')
UNION SELECT 'ops_request', 'runway_mode', request_id, runway_mode
      FROM ops_request WHERE runway_mode NOT IN ('takeoff', 'landing')
UNION SELECT 'ops_request', 'position_name', request_id, position_name
      FROM ops_request WHERE position_name NOT IN ('pilot', 'mechanic', 'dispatcher')
