WITH legs AS (
    SELECT *, lag(seq) OVER track AS previous_seq, lag(coordinates) OVER track AS came_from,
           ${micros: lag(event_time) OVER track, event_time} / 1e6 AS elapsed_seconds
    FROM ${fixes}
    WINDOW track AS (PARTITION BY plane_id ORDER BY event_time, seq)
)
SELECT seq, plane_id, event_time, previous_seq, ${great_circle_km: came_from, coordinates} AS distance_km,
       elapsed_seconds
FROM legs
WHERE distance_km > 20 + 900 * elapsed_seconds / 3600
