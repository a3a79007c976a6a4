WITH legs AS (
    SELECT *, row_number() OVER (PARTITION BY passport ORDER BY planed_take_off_time, code_flight) AS leg
    FROM (SELECT DISTINCT passport, code_flight FROM booking) JOIN flight USING (code_flight)
    WHERE planed_take_off_time IS NOT NULL AND planed_landing_time IS NOT NULL
)
SELECT i.passport, i.code_flight AS inbound_flight, o.code_flight AS outbound_flight,
       i.landing_airport_id AS airport_id,
       ${micros: i.planed_landing_time, o.planed_take_off_time} / 60e6 AS planned_minutes,
       ${micros: i.actual_landing_time, o.actual_take_off_time} / 60e6 AS actual_minutes,
       actual_minutes < 30 AS missed
FROM legs i
JOIN legs o ON o.passport = i.passport AND o.leg = i.leg + 1 AND o.take_off_airport_id = i.landing_airport_id
WHERE planned_minutes BETWEEN 0 AND 24 * 60
