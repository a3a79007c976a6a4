SELECT * FROM ${runway_decisions: requested_at}
