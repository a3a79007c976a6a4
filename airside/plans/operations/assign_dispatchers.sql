SELECT * EXCLUDE (load_before) FROM ${dispatcher_decisions: requested_at}
