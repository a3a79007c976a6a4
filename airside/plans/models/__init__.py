"""ML models for plane type clustering, arrival delays, check failures, departure forecasts and track anomalies."""
