SELECT 'plane' AS entity, plane_id AS entity_id, base_airport_id AS airport_id
FROM plane ANTI JOIN flight USING (plane_id)
UNION ALL
SELECT 'runway', strip_id, airport_id
FROM runway ANTI JOIN ${movements} USING (strip_id)
UNION ALL
SELECT 'mechanic', employee_id, airport_id
FROM employee ANTI JOIN (FROM status_log SEMI JOIN mechanical_check USING (note_id)) USING (employee_id)
WHERE position_id = 2
