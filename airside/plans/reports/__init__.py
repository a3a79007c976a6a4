"""Standard reports on aircraft, dispatchers, runways, the schedule and mechanics."""
