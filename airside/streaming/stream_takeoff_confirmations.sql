SELECT request_id, q.plane_id, requested_at, seq, event_time AS confirmed_at,
       ${micros: requested_at, event_time} / 60e6 AS wait_minutes
FROM ops_request q
LEFT JOIN (SELECT * FROM plane_update WHERE set_state = 'in flight' AND altitude > 100) u
       ON u.plane_id = q.plane_id AND ${micros: requested_at, event_time} BETWEEN 0 AND 3600e6
WHERE kind = 'runway' AND runway_mode = 'takeoff'
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY event_time, seq) = 1
