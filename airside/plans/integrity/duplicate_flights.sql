SELECT f.code_flight, min(same.code_flight) AS original_flight, count(*) AS codes,
       plane_id, take_off_airport_id, landing_airport_id, planed_take_off_time
FROM flight f
JOIN flight same USING (plane_id, take_off_airport_id, landing_airport_id, planed_take_off_time)
GROUP BY ALL
HAVING original_flight < f.code_flight
