WITH moves AS (
    SELECT code_flight, plane_id, strip_take_off_id AS strip_id, actual_take_off_time AS happened FROM flight
    UNION ALL
    SELECT code_flight, plane_id, strip_landing_id, actual_landing_time FROM flight
)
SELECT note_number, happened AS let_go_time, code_flight,
       CASE WHEN destination_time IS NULL THEN 'no_start' WHEN happened IS NULL THEN 'no_movement' ELSE 'closed' END
           AS outcome
FROM strip_log h
LEFT JOIN moves m ON m.plane_id = h.plane_id AND m.strip_id = h.strip_id AND happened >= destination_time
WHERE h.let_go_time IS NULL
QUALIFY row_number() OVER (PARTITION BY note_number ORDER BY happened, code_flight) = 1
