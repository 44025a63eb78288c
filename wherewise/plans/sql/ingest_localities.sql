-- Valid sites: one row per site id with usable coordinates.
SELECT site_id, name, ward, lat, lng, zone FROM valid_sites
