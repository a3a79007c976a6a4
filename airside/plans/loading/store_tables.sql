WITH filed(table_name, filed_by) AS (
    SELECT 'flight', actual_take_off_time FROM flight
    UNION ALL SELECT 'dispatcher_responsibility', start_time FROM dispatcher_responsibility
    UNION ALL SELECT 'airport', NULL FROM airport
    UNION ALL SELECT 'runway', NULL FROM runway
    UNION ALL SELECT 'hangar', NULL FROM hangar
    UNION ALL SELECT 'plane', NULL FROM plane
    UNION ALL SELECT 'employee', NULL FROM employee
    UNION ALL SELECT 'status_log', NULL FROM status_log
    UNION ALL SELECT 'mechanical_check', NULL FROM mechanical_check
    UNION ALL SELECT 'strip_log', NULL FROM strip_log
)
SELECT table_name, date_trunc('month', ${utc_date: filed_by})::DATE AS month, count(*) AS row_count
FROM filed
GROUP BY ALL
