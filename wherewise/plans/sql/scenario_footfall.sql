-- Footfall of each valid scenario on the unchanged data's scale, components clamped to 0..100.
WITH ov AS (
    SELECT s.scenario_id, s.site_id, s.feature, max(s.value) AS value
    FROM scenarios s
    WHERE s.feature IN ('railway_stations', 'metro_stations', 'bus_stops', 'colleges', 'schools', 'offices', 'malls', 'hospitals', 'parking_lots', 'tourist_spots', 'est_rent_sqft') AND s.value IS NOT NULL
      AND s.site_id IN (SELECT site_id FROM features)
    GROUP BY s.scenario_id, s.site_id, s.feature
),
scen AS (
    SELECT DISTINCT scenario_id, site_id FROM scenarios WHERE site_id IN (SELECT site_id FROM features)
),
r AS (
    SELECT s.scenario_id, s.site_id,
           coalesce(max(o.value) FILTER (WHERE o.feature = 'railway_stations'), any_value(f.railway_stations)::DOUBLE) AS railway_stations,
           coalesce(max(o.value) FILTER (WHERE o.feature = 'metro_stations'), any_value(f.metro_stations)::DOUBLE) AS metro_stations,
           coalesce(max(o.value) FILTER (WHERE o.feature = 'bus_stops'), any_value(f.bus_stops)::DOUBLE) AS bus_stops,
           coalesce(max(o.value) FILTER (WHERE o.feature = 'colleges'), any_value(f.colleges)::DOUBLE) AS colleges,
           coalesce(max(o.value) FILTER (WHERE o.feature = 'schools'), any_value(f.schools)::DOUBLE) AS schools,
           coalesce(max(o.value) FILTER (WHERE o.feature = 'offices'), any_value(f.offices)::DOUBLE) AS offices,
           coalesce(max(o.value) FILTER (WHERE o.feature = 'malls'), any_value(f.malls)::DOUBLE) AS malls,
           coalesce(max(o.value) FILTER (WHERE o.feature = 'hospitals'), any_value(f.hospitals)::DOUBLE) AS hospitals,
           coalesce(max(o.value) FILTER (WHERE o.feature = 'parking_lots'), any_value(f.parking_lots)::DOUBLE) AS parking_lots,
           coalesce(max(o.value) FILTER (WHERE o.feature = 'tourist_spots'), any_value(f.tourist_spots)::DOUBLE) AS tourist_spots,
           coalesce(max(o.value) FILTER (WHERE o.feature = 'est_rent_sqft'), any_value(f.est_rent_sqft)::DOUBLE) AS est_rent_sqft
    FROM scen s JOIN features f ON f.site_id = s.site_id
    LEFT JOIN ov o ON o.scenario_id = s.scenario_id AND o.site_id = s.site_id
    GROUP BY s.scenario_id, s.site_id
)
SELECT r.scenario_id, r.site_id,
       round_even((0.3 * coalesce(CASE WHEN b.max_rail > b.min_rail THEN least(100.0, greatest(0.0, ((coalesce(r.railway_stations, 0.0) + coalesce(r.metro_stations, 0.0)) - b.min_rail) / (b.max_rail - b.min_rail) * 100.0)) ELSE 0.0 END, 0.0) + 0.25 * coalesce(CASE WHEN b.max_offices > b.min_offices THEN least(100.0, greatest(0.0, ((coalesce(r.offices, 0.0)) - b.min_offices) / (b.max_offices - b.min_offices) * 100.0)) ELSE 0.0 END, 0.0) + 0.2 * coalesce(CASE WHEN b.max_study > b.min_study THEN least(100.0, greatest(0.0, ((coalesce(r.colleges, 0.0) + coalesce(r.schools, 0.0)) - b.min_study) / (b.max_study - b.min_study) * 100.0)) ELSE 0.0 END, 0.0) + 0.15 * coalesce(CASE WHEN b.max_malls > b.min_malls THEN least(100.0, greatest(0.0, ((coalesce(r.malls, 0.0)) - b.min_malls) / (b.max_malls - b.min_malls) * 100.0)) ELSE 0.0 END, 0.0) + 0.1 * coalesce(CASE WHEN b.max_tourist_spots > b.min_tourist_spots THEN least(100.0, greatest(0.0, ((coalesce(r.tourist_spots, 0.0)) - b.min_tourist_spots) / (b.max_tourist_spots - b.min_tourist_spots) * 100.0)) ELSE 0.0 END, 0.0)) * 10.0, 0) / 10.0 + 0.0 AS overall_footfall,
       round_even((0.4 * coalesce(CASE WHEN b.max_offices > b.min_offices THEN least(100.0, greatest(0.0, ((coalesce(r.offices, 0.0)) - b.min_offices) / (b.max_offices - b.min_offices) * 100.0)) ELSE 0.0 END, 0.0) + 0.3 * coalesce(CASE WHEN b.max_rail > b.min_rail THEN least(100.0, greatest(0.0, ((coalesce(r.railway_stations, 0.0) + coalesce(r.metro_stations, 0.0)) - b.min_rail) / (b.max_rail - b.min_rail) * 100.0)) ELSE 0.0 END, 0.0) + 0.2 * coalesce(CASE WHEN b.max_colleges > b.min_colleges THEN least(100.0, greatest(0.0, ((coalesce(r.colleges, 0.0)) - b.min_colleges) / (b.max_colleges - b.min_colleges) * 100.0)) ELSE 0.0 END, 0.0) + 0.1 * coalesce(CASE WHEN b.max_bus_stops > b.min_bus_stops THEN least(100.0, greatest(0.0, ((coalesce(r.bus_stops, 0.0)) - b.min_bus_stops) / (b.max_bus_stops - b.min_bus_stops) * 100.0)) ELSE 0.0 END, 0.0)) * 10.0, 0) / 10.0 + 0.0 AS morning_footfall,
       round_even((0.4 * coalesce(CASE WHEN b.max_malls > b.min_malls THEN least(100.0, greatest(0.0, ((coalesce(r.malls, 0.0)) - b.min_malls) / (b.max_malls - b.min_malls) * 100.0)) ELSE 0.0 END, 0.0) + 0.3 * coalesce(CASE WHEN b.max_offices > b.min_offices THEN least(100.0, greatest(0.0, ((coalesce(r.offices, 0.0)) - b.min_offices) / (b.max_offices - b.min_offices) * 100.0)) ELSE 0.0 END, 0.0) + 0.2 * coalesce(CASE WHEN b.max_tourist_spots > b.min_tourist_spots THEN least(100.0, greatest(0.0, ((coalesce(r.tourist_spots, 0.0)) - b.min_tourist_spots) / (b.max_tourist_spots - b.min_tourist_spots) * 100.0)) ELSE 0.0 END, 0.0) + 0.1 * coalesce(CASE WHEN b.max_colleges > b.min_colleges THEN least(100.0, greatest(0.0, ((coalesce(r.colleges, 0.0)) - b.min_colleges) / (b.max_colleges - b.min_colleges) * 100.0)) ELSE 0.0 END, 0.0)) * 10.0, 0) / 10.0 + 0.0 AS afternoon_footfall,
       round_even((0.4 * coalesce(CASE WHEN b.max_malls > b.min_malls THEN least(100.0, greatest(0.0, ((coalesce(r.malls, 0.0)) - b.min_malls) / (b.max_malls - b.min_malls) * 100.0)) ELSE 0.0 END, 0.0) + 0.3 * coalesce(CASE WHEN b.max_tourist_spots > b.min_tourist_spots THEN least(100.0, greatest(0.0, ((coalesce(r.tourist_spots, 0.0)) - b.min_tourist_spots) / (b.max_tourist_spots - b.min_tourist_spots) * 100.0)) ELSE 0.0 END, 0.0) + 0.2 * coalesce(CASE WHEN b.max_offices > b.min_offices THEN least(100.0, greatest(0.0, ((coalesce(r.offices, 0.0)) - b.min_offices) / (b.max_offices - b.min_offices) * 100.0)) ELSE 0.0 END, 0.0) + 0.1 * coalesce(CASE WHEN b.max_rail > b.min_rail THEN least(100.0, greatest(0.0, ((coalesce(r.railway_stations, 0.0) + coalesce(r.metro_stations, 0.0)) - b.min_rail) / (b.max_rail - b.min_rail) * 100.0)) ELSE 0.0 END, 0.0)) * 10.0, 0) / 10.0 + 0.0 AS evening_footfall,
       round_even((0.5 * coalesce(CASE WHEN b.max_offices > b.min_offices THEN least(100.0, greatest(0.0, ((coalesce(r.offices, 0.0)) - b.min_offices) / (b.max_offices - b.min_offices) * 100.0)) ELSE 0.0 END, 0.0) + 0.3 * coalesce(CASE WHEN b.max_rail > b.min_rail THEN least(100.0, greatest(0.0, ((coalesce(r.railway_stations, 0.0) + coalesce(r.metro_stations, 0.0)) - b.min_rail) / (b.max_rail - b.min_rail) * 100.0)) ELSE 0.0 END, 0.0) + 0.2 * coalesce(CASE WHEN b.max_bus_stops > b.min_bus_stops THEN least(100.0, greatest(0.0, ((coalesce(r.bus_stops, 0.0)) - b.min_bus_stops) / (b.max_bus_stops - b.min_bus_stops) * 100.0)) ELSE 0.0 END, 0.0)) * 10.0, 0) / 10.0 + 0.0 AS office_hr_footfall,
       round_even((0.5 * coalesce(CASE WHEN b.max_malls > b.min_malls THEN least(100.0, greatest(0.0, ((coalesce(r.malls, 0.0)) - b.min_malls) / (b.max_malls - b.min_malls) * 100.0)) ELSE 0.0 END, 0.0) + 0.3 * coalesce(CASE WHEN b.max_tourist_spots > b.min_tourist_spots THEN least(100.0, greatest(0.0, ((coalesce(r.tourist_spots, 0.0)) - b.min_tourist_spots) / (b.max_tourist_spots - b.min_tourist_spots) * 100.0)) ELSE 0.0 END, 0.0) + 0.2 * coalesce(CASE WHEN b.max_colleges > b.min_colleges THEN least(100.0, greatest(0.0, ((coalesce(r.colleges, 0.0)) - b.min_colleges) / (b.max_colleges - b.min_colleges) * 100.0)) ELSE 0.0 END, 0.0)) * 10.0, 0) / 10.0 + 0.0 AS weekend_footfall
FROM r CROSS JOIN footfall_bounds b
