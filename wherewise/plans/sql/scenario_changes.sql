-- Features whose value a what-if scenario actually changes.
WITH ov AS (
    SELECT s.scenario_id, s.site_id, s.feature, max(s.value) AS value
    FROM scenarios s
    WHERE s.feature IN ('railway_stations', 'metro_stations', 'bus_stops', 'colleges', 'schools', 'offices', 'malls', 'hospitals', 'parking_lots', 'tourist_spots', 'est_rent_sqft') AND s.value IS NOT NULL
      AND s.site_id IN (SELECT site_id FROM features)
    GROUP BY s.scenario_id, s.site_id, s.feature
),
cur AS (
    SELECT site_id, 'railway_stations' AS feature, railway_stations::DOUBLE AS current_value FROM features
    UNION ALL SELECT site_id, 'metro_stations' AS feature, metro_stations::DOUBLE AS current_value FROM features
    UNION ALL SELECT site_id, 'bus_stops' AS feature, bus_stops::DOUBLE AS current_value FROM features
    UNION ALL SELECT site_id, 'colleges' AS feature, colleges::DOUBLE AS current_value FROM features
    UNION ALL SELECT site_id, 'schools' AS feature, schools::DOUBLE AS current_value FROM features
    UNION ALL SELECT site_id, 'offices' AS feature, offices::DOUBLE AS current_value FROM features
    UNION ALL SELECT site_id, 'malls' AS feature, malls::DOUBLE AS current_value FROM features
    UNION ALL SELECT site_id, 'hospitals' AS feature, hospitals::DOUBLE AS current_value FROM features
    UNION ALL SELECT site_id, 'parking_lots' AS feature, parking_lots::DOUBLE AS current_value FROM features
    UNION ALL SELECT site_id, 'tourist_spots' AS feature, tourist_spots::DOUBLE AS current_value FROM features
    UNION ALL SELECT site_id, 'est_rent_sqft' AS feature, est_rent_sqft::DOUBLE AS current_value FROM features
)
SELECT o.scenario_id, o.site_id, o.feature, c.current_value, o.value AS new_value
FROM ov o JOIN cur c USING (site_id, feature)
WHERE abs(o.value - c.current_value) > 1e-9
