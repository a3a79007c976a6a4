-- The runways that updates with the given effects release.
WITH first_flights AS (
    SELECT * FROM flight
    QUALIFY row_number() OVER (PARTITION BY plane_id ORDER BY planed_take_off_time NULLS LAST, code_flight) = 1
)
SELECT seq, plane_id, event_time,
       if(new_state = 'in flight', strip_take_off_id, strip_landing_id) AS strip_id,
       if(new_state = 'in flight', 'takeoff', 'landing') AS reason
FROM {0}
JOIN first_flights USING (plane_id)
WHERE (moved OR altitude_changed) AND new_state != old_state AND strip_id IS NOT NULL
  AND (new_state = 'ready for mechanic inspection' OR (new_state = 'in flight' AND altitude > 100))
