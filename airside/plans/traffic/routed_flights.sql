-- The flights between known airports, with the distance and the actual minutes.
SELECT flight.*, ${great_circle_km: o.coordinates, d.coordinates} AS distance_km,
       ${micros: actual_take_off_time, actual_landing_time} / 60e6 AS minutes
FROM flight
JOIN airport o ON o.airport_id = take_off_airport_id
JOIN airport d ON d.airport_id = landing_airport_id
