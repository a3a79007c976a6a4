WITH counts AS (
    SELECT airport_id, air_name,
           (SELECT count(actual_take_off_time) FROM flight WHERE take_off_airport_id = a.airport_id) AS departures,
           (SELECT count(actual_landing_time) FROM flight WHERE landing_airport_id = a.airport_id) AS arrivals,
           (SELECT count(DISTINCT ticket_code) FROM booking JOIN flight USING (code_flight)
            WHERE take_off_airport_id = a.airport_id AND actual_take_off_time IS NOT NULL) AS departing_tickets,
           (SELECT count(*) FROM runway WHERE airport_id = a.airport_id) AS runways,
           (SELECT count(*) FROM runway WHERE airport_id = a.airport_id AND status = 'free') AS free_runways,
           (SELECT count(*) FROM plane WHERE base_airport_id = a.airport_id) AS based_planes,
           (SELECT count(*) FROM employee WHERE airport_id = a.airport_id AND position_id = 3) AS dispatchers,
           (SELECT count(*) FROM employee WHERE airport_id = a.airport_id AND position_id = 2) AS mechanics
    FROM airport a
)
SELECT *, (departures + arrivals) / nullif(dispatchers, 0) AS movements_per_dispatcher FROM counts
