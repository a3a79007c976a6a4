WITH entries AS (
    SELECT *, row_number() OVER (PARTITION BY plane_id ORDER BY change_time, note_id) AS place,
           row_number() OVER (PARTITION BY plane_id, status ORDER BY change_time, note_id) AS place_in_status
    FROM status_log WHERE plane_id IS NOT NULL
), periods AS (
    SELECT plane_id, status, min(place) AS first_place, min(change_time) AS valid_from,
           arg_min(note_id, place) AS first_note_id, count(*) AS entries
    FROM entries GROUP BY plane_id, status, place - place_in_status
)
SELECT plane_id, row_number() OVER history AS period_no, status, valid_from,
       lead(valid_from) OVER history AS valid_to, first_note_id, entries
FROM periods
WINDOW history AS (PARTITION BY plane_id ORDER BY first_place)
