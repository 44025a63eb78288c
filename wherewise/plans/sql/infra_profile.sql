-- The thirteen infrastructure counts of each site, most first.
SELECT site_id, (row_number() OVER (PARTITION BY site_id ORDER BY count DESC, pos))::INTEGER AS rank, category, count
FROM (SELECT site_id, 'railway_stations' AS category, 0 AS pos, railway_stations::BIGINT AS count FROM infrastructure UNION ALL SELECT site_id, 'metro_stations' AS category, 1 AS pos, metro_stations::BIGINT AS count FROM infrastructure UNION ALL SELECT site_id, 'bus_stops' AS category, 2 AS pos, bus_stops::BIGINT AS count FROM infrastructure UNION ALL SELECT site_id, 'colleges' AS category, 3 AS pos, colleges::BIGINT AS count FROM infrastructure UNION ALL SELECT site_id, 'schools' AS category, 4 AS pos, schools::BIGINT AS count FROM infrastructure UNION ALL SELECT site_id, 'offices' AS category, 5 AS pos, offices::BIGINT AS count FROM infrastructure UNION ALL SELECT site_id, 'malls' AS category, 6 AS pos, malls::BIGINT AS count FROM infrastructure UNION ALL SELECT site_id, 'hospitals' AS category, 7 AS pos, hospitals::BIGINT AS count FROM infrastructure UNION ALL SELECT site_id, 'parking_lots' AS category, 8 AS pos, parking_lots::BIGINT AS count FROM infrastructure UNION ALL SELECT site_id, 'tourist_spots' AS category, 9 AS pos, tourist_spots::BIGINT AS count FROM infrastructure UNION ALL SELECT site_id, 'existing_cafes' AS category, 10 AS pos, existing_cafes::BIGINT AS count FROM infrastructure UNION ALL SELECT site_id, 'existing_restaurants' AS category, 11 AS pos, existing_restaurants::BIGINT AS count FROM infrastructure UNION ALL SELECT site_id, 'existing_gyms' AS category, 12 AS pos, existing_gyms::BIGINT AS count FROM infrastructure) p
