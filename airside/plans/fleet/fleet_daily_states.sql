WITH entries AS (
    SELECT *, ${utc_date: change_time} AS logged_on,
           lead(${utc_date: change_time}) OVER (PARTITION BY plane_id ORDER BY change_time, note_id) AS replaced_on
    FROM status_log WHERE plane_id IS NOT NULL
), days AS (
    SELECT unnest(generate_series(min(logged_on), max(logged_on), INTERVAL 1 DAY))::DATE AS state_date
    FROM entries
)
SELECT state_date, status, count(*) AS planes,
       count(*) / sum(count(*)) OVER (PARTITION BY state_date) AS fleet_share
FROM days JOIN entries ON logged_on <= state_date AND state_date < ifnull(replaced_on, DATE 'infinity')
GROUP BY state_date, status
