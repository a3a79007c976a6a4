"""Traffic metrics by airport, route and passenger, and path searches over the route network."""
