WITH reports AS (
    SELECT *, ${micros: lag(event_time) OVER track, event_time} AS silence
    FROM (SELECT DISTINCT * FROM plane_update WHERE plane_id IS NOT NULL)
    WINDOW track AS (PARTITION BY plane_id ORDER BY event_time, seq)
), numbered AS (
    SELECT *, count(*) FILTER (silence > 3600e6) OVER (PARTITION BY plane_id ORDER BY event_time, seq) AS session_no
    FROM reports
)
SELECT plane_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS reports,
       max(altitude) AS max_altitude
FROM numbered
GROUP BY plane_id, session_no
