"""Position report analysis: flight tracks, arrivals, airport zones, position jumps and close passes."""
