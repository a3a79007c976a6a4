SELECT code_flight, plane_id, actual_take_off_time, note_id, status,
       ${micros: change_time, actual_take_off_time} / 3600e6 AS hours_since_entry
FROM flight JOIN status_log USING (plane_id)
WHERE change_time < actual_take_off_time
QUALIFY row_number() OVER (PARTITION BY code_flight ORDER BY change_time DESC, note_id DESC) = 1
    AND status IN ('malfunctioning', 'under mechanic inspection', 'ready for mechanic inspection')
