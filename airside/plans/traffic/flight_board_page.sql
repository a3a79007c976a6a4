SELECT o.airport_id,
       row_number() OVER (PARTITION BY o.airport_id ORDER BY planed_take_off_time NULLS LAST, code_flight)
           AS board_position,
       code_flight, planed_take_off_time AS planned_departure, d.air_name AS destination
FROM flight
JOIN airport o ON o.airport_id = take_off_airport_id
LEFT JOIN airport d ON d.airport_id = landing_airport_id
QUALIFY board_position BETWEEN 11 AND 20
