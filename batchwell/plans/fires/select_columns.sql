SELECT fod_id, latitude, longitude, county, fire_year, stat_cause_code, stat_cause_descr FROM wildfires
