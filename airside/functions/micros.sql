-- Microseconds from one timestamp to another.
epoch_us({1}) - epoch_us({0})
