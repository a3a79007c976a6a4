WITH applied AS ${valid_updates}, effects AS ${update_effects: applied}
SELECT * EXCLUDE (arrivals) FROM ${updated_planes: effects}
