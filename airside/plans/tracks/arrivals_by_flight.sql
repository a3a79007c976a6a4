WITH owned AS (
    SELECT * FROM ${fixes} JOIN flight USING (plane_id)
    WHERE actual_take_off_time <= event_time
    QUALIFY row_number() OVER (PARTITION BY seq ORDER BY actual_take_off_time DESC, code_flight) = 1
)
SELECT code_flight, plane_id, seq, event_time AS arrived_at,
       ${great_circle_km: o.coordinates, a.coordinates} AS distance_km,
       ${micros: event_time, actual_landing_time} / 60e6 AS minutes_to_landing
FROM owned o JOIN airport a ON airport_id = landing_airport_id
WHERE distance_km < 20
QUALIFY row_number() OVER (PARTITION BY code_flight ORDER BY event_time, seq) = 1
