SELECT employee_id, position_name, duty_code FROM employee JOIN ${standard_links} USING (position_id)
