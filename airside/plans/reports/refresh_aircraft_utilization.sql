SELECT plane_id, date_trunc('month', ${utc_date: actual_take_off_time})::DATE AS flight_month,
       count(*) AS flights_num, sum(flown) / 3600e6 AS flight_hours, max(actual_take_off_time) AS last_take_off
FROM ${completed_flights}
WHERE plane_id IS NOT NULL
GROUP BY ALL
