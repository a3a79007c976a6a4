SELECT * FROM ${runway_decisions: request_id}
