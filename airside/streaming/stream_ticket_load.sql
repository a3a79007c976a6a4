SELECT DISTINCT t.ticket_code, t.code_flight, line_id, booked_at
FROM ${load_tickets} t JOIN booking USING (line_id)
WHERE outcome = 'loaded'
