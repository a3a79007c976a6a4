WITH applied AS ${valid_updates}
SELECT seq, plane_id, event_time, old_state, new_state, moved, altitude_changed, distance_km, fired
FROM ${update_effects: applied}
