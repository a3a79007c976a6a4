WITH cuts(cut) AS (
    VALUES (TIMESTAMPTZ '2027-01-02 00:00:00+00'), ('2027-01-03 00:00:00+00'), ('2027-01-04 00:00:00+00')
), reach AS (
    SELECT DISTINCT seq, max(event_time) OVER (ORDER BY seq) AS reached FROM plane_update
), delivered AS (
    SELECT *, 1 + (SELECT count(*) FROM cuts WHERE cut <= reached) AS delivery
    FROM ${valid_updates} JOIN reach USING (seq)
), standing AS (
    FROM ${standing_decisions: 1} UNION ALL FROM ${standing_decisions: 2}
    UNION ALL FROM ${standing_decisions: 3} UNION ALL FROM ${standing_decisions: 4}
), stood_before AS (
    SELECT * REPLACE (delivery + 1 AS delivery) FROM standing WHERE delivery < 4
), added AS (
    SELECT *, (SELECT ifnull(max(note_id), 0) FROM status_log)
              + if(decision = 'arrival', row_number() OVER (PARTITION BY decision ORDER BY delivery, event_time, seq),
                   NULL) AS note_id
    FROM (FROM standing EXCEPT FROM stood_before)
), withdrawn AS (
    SELECT gone.*, added.note_id
    FROM (FROM stood_before EXCEPT FROM standing) gone
    ASOF JOIN added ON gone.seq = added.seq AND gone.decision = added.decision AND gone.delivery > added.delivery
)
SELECT delivery, seq, decision, action, plane_id, event_time, strip_id, note_id
FROM (SELECT *, 'added' AS action FROM added UNION ALL SELECT *, 'withdrawn' FROM withdrawn)
