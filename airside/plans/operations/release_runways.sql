WITH applied AS ${valid_updates}, effects AS ${update_effects: applied}
SELECT * FROM ${runway_releases: effects}
