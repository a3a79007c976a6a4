-- Kilometres between two points on a sphere of radius 6371; null unless both are finite.
CASE WHEN isfinite(({0}).latitude) AND isfinite(({0}).longitude)
      AND isfinite(({1}).latitude) AND isfinite(({1}).longitude)
THEN 2 * 6371 * atan2(
    sqrt(greatest(0, sin(radians(({1}).latitude - ({0}).latitude) / 2) ** 2 + cos(radians(({0}).latitude))
        * cos(radians(({1}).latitude)) * sin(radians(({1}).longitude - ({0}).longitude) / 2) ** 2)),
    sqrt(greatest(0, sin(radians(({1}).latitude + ({0}).latitude) / 2) ** 2 + cos(radians(({0}).latitude))
        * cos(radians(({1}).latitude)) * cos(radians(({1}).longitude - ({0}).longitude) / 2) ** 2)))
END
