WITH reports AS (
    SELECT DISTINCT seq, plane_id, event_time, coordinates,
           CASE WHEN coordinates IS NULL OR list_count([plane_id, direction, pitch, speed]) < 4
                    THEN 'missing_value'
                WHEN plane_id NOT IN (SELECT plane_id FROM plane) THEN 'unknown_plane' END AS fault
    FROM plane_update
)
SELECT seq, plane_id, event_time AS ttime,
       ifnull(fault, if(seq = min(seq) OVER (PARTITION BY event_time, coordinates, fault), 'loaded', 'exists'))
           AS outcome
FROM reports
