WITH flights AS (
    SELECT *, row_number() OVER (PARTITION BY plane_id ORDER BY actual_take_off_time, code_flight) AS place
    FROM ${completed_flights}
)
SELECT f.code_flight, f.plane_id, n.code_flight AS next_flight, f.landing_airport_id AS airport_id,
       ${micros: f.actual_landing_time, n.actual_take_off_time} / 60e6 AS ground_minutes,
       CASE WHEN ground_minutes < 0 THEN 'overlap'
            WHEN f.landing_airport_id = n.take_off_airport_id THEN 'ok'
            WHEN f.landing_airport_id != n.take_off_airport_id THEN 'other_airport'
            ELSE 'unknown_airport' END AS finding
FROM flights f JOIN flights n ON n.plane_id = f.plane_id AND n.place = f.place + 1
