WITH arrived AS (
    SELECT *, event_time < max(event_time) OVER (PARTITION BY plane_id ORDER BY seq) AS late FROM ${valid_updates}
), applied AS (
    SELECT * FROM arrived WHERE NOT late
), effects AS ${update_effects: applied}
SELECT plane_id, latitude, longitude, altitude, plane_state, updates_applied,
       (SELECT count(*) FROM arrived a WHERE late AND a.plane_id = p.plane_id) AS late_updates, arrivals
FROM ${updated_planes: effects} p
