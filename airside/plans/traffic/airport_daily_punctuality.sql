WITH days AS (
    SELECT airport_id, ${utc_date: planed_take_off_time} AS flight_date, count(*) AS flights,
           count(delay_minutes) AS departed, count(*) FILTER (delay_minutes > 15) AS late,
           avg(delay_minutes) AS avg_deviation
    FROM ${departure_delays}
    WHERE planed_take_off_time IS NOT NULL
    GROUP BY ALL
)
SELECT *, (SELECT sum(w.late) / nullif(sum(w.departed), 0) FROM days w
           WHERE w.airport_id = d.airport_id AND w.flight_date BETWEEN d.flight_date - 6 AND d.flight_date)
              AS late_share_7d
FROM days d
