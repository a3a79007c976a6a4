-- Every plane after the given effects of updates.
SELECT plane_id,
       if(seq IS NULL, p.coordinates.latitude, e.coordinates.latitude) AS latitude,
       if(seq IS NULL, p.coordinates.longitude, e.coordinates.longitude) AS longitude,
       if(seq IS NULL, p.altitude, e.altitude) AS altitude,
       ifnull(new_state, p.plane_state) AS plane_state,
       count(seq) OVER (PARTITION BY plane_id) AS updates_applied,
       event_time AS last_event_time,
       count(*) FILTER (fired) OVER (PARTITION BY plane_id) AS arrivals
FROM plane p
LEFT JOIN {0} e USING (plane_id)
QUALIFY row_number() OVER (PARTITION BY plane_id ORDER BY event_time DESC, seq DESC) = 1
