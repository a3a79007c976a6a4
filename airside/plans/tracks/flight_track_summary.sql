WITH legs AS (
    SELECT *, lag(coordinates) OVER track AS came_from, lag(event_time) OVER track AS came_at
    FROM flight JOIN ${fixes} USING (plane_id)
    WHERE event_time BETWEEN actual_take_off_time AND actual_landing_time
    WINDOW track AS (PARTITION BY code_flight ORDER BY event_time, seq)
)
SELECT code_flight, plane_id, count(*) AS fixes,
       ifnull(sum(${great_circle_km: came_from, coordinates}), 0) AS track_km,
       max(altitude) AS max_altitude, max(speed) AS max_speed,
       max(${micros: came_at, event_time}) / 1e6 AS longest_gap_seconds
FROM legs
GROUP BY code_flight, plane_id
