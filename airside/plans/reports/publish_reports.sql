SELECT 'aircraft_utilization' AS report_name, count(*) AS row_count,
       ifnull(sum(flights_num), 0)::BIGINT AS control_total
FROM ${aircraft_utilization}
UNION ALL
SELECT 'dispatcher_workload', count(*), ifnull(sum(all_accompaniment), 0)::BIGINT FROM ${dispatcher_workload}
UNION ALL
SELECT 'runway_usage', count(*), ifnull(sum(takeoff_count + landing_count), 0)::BIGINT FROM ${runway_usage}
UNION ALL
SELECT 'schedule_deviation', count(*), count(*) FILTER (flight_status = 'completed') FROM ${schedule_deviation}
UNION ALL
SELECT 'mechanic_performance', count(*), ifnull(sum(total_checks), 0)::BIGINT FROM ${mechanic_performance}
