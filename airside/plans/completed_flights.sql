-- The flights with both actual times, and the microseconds between them.
SELECT *, ${micros: actual_take_off_time, actual_landing_time} AS flown
FROM flight
WHERE actual_take_off_time IS NOT NULL AND actual_landing_time IS NOT NULL
