-- The flights from known airports, with the minutes from planned to actual take-off.
SELECT flight.*, airport_id, ${micros: planed_take_off_time, actual_take_off_time} / 60e6 AS delay_minutes
FROM flight JOIN airport ON airport_id = take_off_airport_id
