WITH loc AS (SELECT * FROM localities),
checks AS (
    SELECT 'localities' AS table_name, 'repeated_rows' AS check_name,
           (SELECT count(*) FROM loc) - (SELECT count(*) FROM (SELECT DISTINCT * FROM loc)) AS violations
    UNION ALL SELECT 'localities', 'conflicting_site_id',
           (SELECT count(*) FROM (SELECT site_id FROM (SELECT DISTINCT * FROM loc) GROUP BY site_id HAVING count(*) > 1))
    UNION ALL SELECT 'localities', 'missing_coordinates', (SELECT count(*) FROM loc WHERE lat IS NULL OR lng IS NULL OR isnan(lat) OR isnan(lng))
    UNION ALL SELECT 'localities', 'out_of_box', (SELECT count(*) FROM loc WHERE lat IS NOT NULL AND lng IS NOT NULL
           AND NOT (lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180))
    UNION ALL SELECT 'localities', 'null_zone', (SELECT count(*) FROM loc WHERE zone IS NULL)
    UNION ALL SELECT 'localities', 'null_ward', (SELECT count(*) FROM loc WHERE ward IS NULL)
    UNION ALL SELECT 'site_rates', 'null_rate', (SELECT count(*) FROM site_rates WHERE reckoner_rate IS NULL)
    UNION ALL SELECT 'site_rates', 'zero_rate', (SELECT count(*) FROM site_rates WHERE reckoner_rate = 0)
    UNION ALL SELECT 'site_rates', 'unmatched_name', (SELECT count(*) FROM site_rates r WHERE NOT EXISTS (SELECT 1 FROM valid_sites s WHERE s.name = r.name))
    UNION ALL SELECT 'zone_rates', 'zero_rate', (SELECT count(*) FROM zone_rates WHERE reckoner_rate = 0)
    UNION ALL SELECT 'zone_rates', 'missing_zone', (SELECT count(DISTINCT zone) FROM valid_sites s WHERE zone IS NOT NULL
           AND NOT EXISTS (SELECT 1 FROM zone_rates z WHERE z.zone = s.zone))
    UNION ALL SELECT 'scenarios', 'unknown_feature', (SELECT count(*) FROM scenarios WHERE feature NOT IN
           ('railway_stations', 'metro_stations', 'bus_stops', 'colleges', 'schools', 'offices', 'malls', 'hospitals',
            'parking_lots', 'tourist_spots', 'est_rent_sqft'))
    UNION ALL SELECT 'scenarios', 'null_value', (SELECT count(*) FROM scenarios WHERE value IS NULL)
    UNION ALL SELECT 'scenarios', 'unknown_site', (SELECT count(*) FROM scenarios c WHERE NOT EXISTS (SELECT 1 FROM valid_sites s WHERE s.site_id = c.site_id))
    UNION ALL SELECT 'site_pairs', 'self_pair', (SELECT count(*) FROM site_pairs WHERE site_a = site_b)
    UNION ALL SELECT 'site_pairs', 'unknown_site', (SELECT count(*) FROM site_pairs p
           WHERE NOT EXISTS (SELECT 1 FROM valid_sites s WHERE s.site_id = p.site_a)
              OR NOT EXISTS (SELECT 1 FROM valid_sites s WHERE s.site_id = p.site_b))
)
SELECT table_name, check_name, violations::BIGINT AS violations FROM checks
