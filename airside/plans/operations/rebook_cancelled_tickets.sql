WITH flights AS (
    SELECT *, ifnull(actual_take_off_time IS NULL AND actual_landing_time IS NULL
                     AND planed_take_off_time < TIMESTAMPTZ '2027-01-05 00:00:00+00', false) AS cancelled
    FROM flight
), replacements AS (
    SELECT gone.code_flight AS old_flight, later.code_flight AS new_flight,
           CASE WHEN gone.take_off_airport_id IS NULL OR gone.landing_airport_id IS NULL THEN 'no_route'
                WHEN later.code_flight IS NULL THEN 'no_later_flight'
                ELSE 'rebooked' END AS outcome,
           ${micros: gone.planed_take_off_time, later.planed_take_off_time} / 60000000 AS wait_minutes
    FROM flights gone
    LEFT JOIN (FROM flights WHERE NOT cancelled) later
        ON later.take_off_airport_id = gone.take_off_airport_id
       AND later.landing_airport_id = gone.landing_airport_id
       AND later.planed_take_off_time > gone.planed_take_off_time
    WHERE gone.cancelled
    QUALIFY row_number() OVER (PARTITION BY gone.code_flight ORDER BY later.planed_take_off_time, later.code_flight) = 1
)
SELECT ticket_code, replacements.*
FROM ${load_tickets} ticket
JOIN replacements ON old_flight = code_flight
WHERE ticket.outcome = 'loaded'
