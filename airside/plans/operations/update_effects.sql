-- The given updates with what each one changes.
WITH compared AS (
    SELECT u.*, p.plane_state,
           u.coordinates IS DISTINCT FROM lag(u.coordinates, 1, p.coordinates) OVER track AS moved,
           u.altitude IS DISTINCT FROM lag(u.altitude, 1, p.altitude) OVER track AS altitude_changed,
           ${great_circle_km: u.coordinates, destination} AS distance_km
    FROM {0} u
    JOIN plane p USING (plane_id)
    LEFT JOIN ${plane_destinations} USING (plane_id)
    WINDOW track AS (PARTITION BY plane_id ORDER BY event_time, seq)
), ruled AS (
    SELECT *, ifnull(moved AND distance_km < 20, false) AS hit,
           if(hit, 'ready for mechanic inspection', set_state) AS imposed
    FROM compared
), traced AS (
    SELECT *, ifnull(lag(imposed IGNORE NULLS) OVER track, plane_state) AS old_state
    FROM ruled
    WINDOW track AS (PARTITION BY plane_id ORDER BY event_time, seq)
)
SELECT *, ifnull(imposed, old_state) AS new_state, hit AND ifnull(set_state, old_state) != imposed AS fired
FROM traced
