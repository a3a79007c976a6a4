SELECT seq,
       (SELECT ifnull(max(note_id), 0) FROM status_log) + row_number() OVER (ORDER BY event_time, seq) AS note_id,
       plane_id, NULL::BIGINT AS employee_id, event_time AS change_time, new_state AS status, distance_km
FROM ${plane_update_transitions}
WHERE fired
