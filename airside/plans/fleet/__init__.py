"""Fleet analytics: plane rotations, status history, maintenance and crews."""
