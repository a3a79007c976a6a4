-- Each plane's flight with the earliest planned landing at a named airport, and that airport's point.
SELECT plane_id, code_flight, landing_airport_id, coordinates AS destination
FROM flight
LEFT JOIN airport ON airport_id = landing_airport_id
WHERE landing_airport_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY plane_id ORDER BY planed_landing_time NULLS LAST, code_flight) = 1
