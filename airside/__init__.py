"""Airport-operations reports, rules, batch loads and streaming jobs on Apache Spark."""
