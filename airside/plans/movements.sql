-- Every actual take-off and landing.
SELECT movement.*
FROM (
    SELECT unnest([
        struct_pack(takeoff := true, airport_id := take_off_airport_id,
                    strip_id := strip_take_off_id, happened := actual_take_off_time),
        struct_pack(takeoff := false, airport_id := landing_airport_id,
                    strip_id := strip_landing_id, happened := actual_landing_time)
    ]) AS movement
    FROM flight
)
WHERE movement.happened IS NOT NULL
