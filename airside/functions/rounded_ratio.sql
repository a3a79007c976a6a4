-- The ratio of two whole numbers to 2 places, halves away from zero.
sign({0}) * ((200 * abs({0})::HUGEINT + ({1})) // (2 * nullif({1}, 0)::HUGEINT)) / 100
