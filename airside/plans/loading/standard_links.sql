-- The duties of each position.
SELECT *
FROM (VALUES (1, 'pilot', 'D001'), (2, 'mechanic', 'D002'), (3, 'dispatcher', 'D003'), (3, 'dispatcher', 'D004'))
    AS links (position_id, position_name, duty_code)
