SELECT plane_id, seq, event_time, coordinates.latitude, coordinates.longitude, altitude, direction, speed
FROM ${fixes}
QUALIFY row_number() OVER (PARTITION BY plane_id ORDER BY event_time DESC, seq DESC) = 1
