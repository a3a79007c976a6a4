WITH airborne AS (
    SELECT code_flight, plane_id, epoch_us(actual_take_off_time) AS up, epoch_us(actual_landing_time) AS down
    FROM flight WHERE plane_id IS NOT NULL AND down > up
), duties AS (
    SELECT code_flight, dispatcher_id,
           greatest(epoch_us(start_time), up) AS began, least(epoch_us(end_time), down) AS ended
    FROM airborne JOIN dispatcher_responsibility USING (plane_id) WHERE ended > began
), cuts AS (
    SELECT code_flight, unnest([up, down]) AS t FROM airborne
    UNION
    SELECT code_flight, unnest([began, ended]) FROM duties
), stretches AS (
    SELECT code_flight, (lead(t) OVER (PARTITION BY code_flight ORDER BY t) - t) / 60e6 AS length,
           (SELECT count(DISTINCT dispatcher_id) FROM duties d
            WHERE d.code_flight = c.code_flight AND began <= t AND t < ended) AS in_charge
    FROM cuts c
)
SELECT code_flight, plane_id,
       (SELECT count(DISTINCT dispatcher_id) FROM duties d WHERE d.code_flight = a.code_flight) AS dispatchers,
       ifnull(sum(length) FILTER (in_charge = 0), 0) AS uncovered_minutes,
       count(length) FILTER (in_charge = 0) AS gaps,
       ifnull(max(length) FILTER (in_charge = 0), 0) AS longest_gap_minutes,
       ifnull(sum(length) FILTER (in_charge > 1), 0) AS shared_minutes
FROM airborne a JOIN stretches USING (code_flight)
GROUP BY a.code_flight, plane_id
