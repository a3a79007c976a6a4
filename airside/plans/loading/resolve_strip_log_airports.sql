SELECT note_number, plane_id, strip_id, r.airport_id, l.airport_id AS logged_airport_id,
       CASE WHEN l.airport_id = r.airport_id THEN 'kept'
            WHEN l.airport_id != r.airport_id THEN 'corrected'
            ELSE 'filled' END AS resolution,
       destination_time, let_go_time
FROM strip_log l JOIN runway r USING (strip_id)
