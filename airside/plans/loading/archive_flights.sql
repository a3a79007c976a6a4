SELECT ifnull(strftime(${utc_date: actual_take_off_time}, '%Y-%m'), 'none') AS flight_month,
       count(*) AS flights, count(DISTINCT code_flight) AS distinct_codes, count(actual_landing_time) AS landed,
       min(actual_take_off_time) AS first_take_off, max(actual_take_off_time) AS last_take_off
FROM flight
GROUP BY flight_month
