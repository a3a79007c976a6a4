WITH counts AS (
    SELECT code_flight, count(DISTINCT ticket_code) AS tickets, count(DISTINCT passport) AS passengers,
           ${micros: planed_landing_time, actual_landing_time} / 60e6 AS minutes_late
    FROM flight LEFT JOIN booking USING (code_flight)
    GROUP BY ALL
), shared AS (
    SELECT code_flight FROM booking WHERE ticket_code IS NOT NULL
    GROUP BY code_flight, ticket_code HAVING count(DISTINCT passport) > 1
)
SELECT code_flight, tickets, passengers,
       (SELECT count(*) FROM shared WHERE shared.code_flight = counts.code_flight) AS shared_tickets,
       passengers * if(minutes_late < 0, 0, minutes_late) AS lost_passenger_minutes
FROM counts
