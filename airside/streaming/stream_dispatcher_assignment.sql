SELECT * EXCLUDE (responsibility_id) FROM ${dispatcher_decisions: request_id}
