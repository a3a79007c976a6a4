SELECT d.airport_id,
       (row_number() OVER (PARTITION BY d.airport_id ORDER BY delay_minutes DESC, code_flight))::INT AS delay_rank,
       code_flight, delay_minutes, employee_name
FROM ${departure_delays} d
LEFT JOIN employee USING (employee_id)
WHERE delay_minutes > 0
QUALIFY delay_rank <= 10
