-- Common steps of the site-selection chain, as DuckDB CTEs over the raw tables.
-- Rounding is half to even on doubles: round_even(x * 10^d, 0) / 10^d.
valid_sites AS (
    SELECT DISTINCT site_id, name, ward, lat, lng, zone
    FROM localities
    WHERE lat IS NOT NULL AND lng IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lng)
      AND lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180
),
element_state AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY element_type, element_id ORDER BY version DESC) AS rn
        FROM map_elements)
    WHERE rn = 1
),
live_elements AS (
    SELECT element_type, element_id, version, changeset, edited_at, lat, lng, tags
    FROM element_state WHERE visible
),
classified AS (
    SELECT element_type, element_id, lat, lng, 'railway_stations' AS category, 'infrastructure' AS kind, 1000 AS radius_m FROM live_elements WHERE coalesce(tags['railway'] = 'station', false) OR coalesce(tags['railway'] = 'halt', false)
    UNION ALL
    SELECT element_type, element_id, lat, lng, 'metro_stations' AS category, 'infrastructure' AS kind, 1000 AS radius_m FROM live_elements WHERE coalesce(tags['station'] = 'subway', false) OR coalesce(tags['railway'] = 'subway', false)
    UNION ALL
    SELECT element_type, element_id, lat, lng, 'bus_stops' AS category, 'infrastructure' AS kind, 500 AS radius_m FROM live_elements WHERE coalesce(tags['highway'] = 'bus_stop', false) OR coalesce(tags['public_transport'] = 'platform', false)
    UNION ALL
    SELECT element_type, element_id, lat, lng, 'colleges' AS category, 'infrastructure' AS kind, 1500 AS radius_m FROM live_elements WHERE coalesce(tags['amenity'] = 'college', false) OR coalesce(tags['amenity'] = 'university', false)
    UNION ALL
    SELECT element_type, element_id, lat, lng, 'schools' AS category, 'infrastructure' AS kind, 1000 AS radius_m FROM live_elements WHERE coalesce(tags['amenity'] = 'school', false)
    UNION ALL
    SELECT element_type, element_id, lat, lng, 'offices' AS category, 'infrastructure' AS kind, 1000 AS radius_m FROM live_elements WHERE map_contains(tags, 'office')
    UNION ALL
    SELECT element_type, element_id, lat, lng, 'malls' AS category, 'infrastructure' AS kind, 2000 AS radius_m FROM live_elements WHERE coalesce(tags['shop'] = 'mall', false) OR coalesce(tags['shop'] = 'department_store', false)
    UNION ALL
    SELECT element_type, element_id, lat, lng, 'hospitals' AS category, 'infrastructure' AS kind, 1000 AS radius_m FROM live_elements WHERE coalesce(tags['amenity'] = 'hospital', false) OR coalesce(tags['amenity'] = 'clinic', false)
    UNION ALL
    SELECT element_type, element_id, lat, lng, 'parking_lots' AS category, 'infrastructure' AS kind, 500 AS radius_m FROM live_elements WHERE coalesce(tags['amenity'] = 'parking', false)
    UNION ALL
    SELECT element_type, element_id, lat, lng, 'tourist_spots' AS category, 'infrastructure' AS kind, 2000 AS radius_m FROM live_elements WHERE map_contains(tags, 'tourism') OR map_contains(tags, 'historic')
    UNION ALL
    SELECT element_type, element_id, lat, lng, 'existing_cafes' AS category, 'infrastructure' AS kind, 500 AS radius_m FROM live_elements WHERE coalesce(tags['amenity'] = 'cafe', false)
    UNION ALL
    SELECT element_type, element_id, lat, lng, 'existing_restaurants' AS category, 'infrastructure' AS kind, 500 AS radius_m FROM live_elements WHERE coalesce(tags['amenity'] = 'restaurant', false)
    UNION ALL
    SELECT element_type, element_id, lat, lng, 'existing_gyms' AS category, 'infrastructure' AS kind, 1000 AS radius_m FROM live_elements WHERE coalesce(tags['leisure'] = 'fitness_centre', false)
    UNION ALL
    SELECT element_type, element_id, lat, lng, 'restaurant' AS category, 'business' AS kind, 800 AS radius_m FROM live_elements WHERE coalesce(tags['amenity'] = 'restaurant', false)
    UNION ALL
    SELECT element_type, element_id, lat, lng, 'cafe' AS category, 'business' AS kind, 800 AS radius_m FROM live_elements WHERE coalesce(tags['amenity'] = 'cafe', false)
    UNION ALL
    SELECT element_type, element_id, lat, lng, 'gym' AS category, 'business' AS kind, 800 AS radius_m FROM live_elements WHERE coalesce(tags['leisure'] = 'fitness_centre', false) OR coalesce(tags['leisure'] = 'sports_centre', false)
    UNION ALL
    SELECT element_type, element_id, lat, lng, 'pharmacy' AS category, 'business' AS kind, 800 AS radius_m FROM live_elements WHERE coalesce(tags['amenity'] = 'pharmacy', false)
    UNION ALL
    SELECT element_type, element_id, lat, lng, 'beauty_salon' AS category, 'business' AS kind, 800 AS radius_m FROM live_elements WHERE coalesce(tags['shop'] = 'beauty', false) OR coalesce(tags['shop'] = 'hairdresser', false)
    UNION ALL
    SELECT element_type, element_id, lat, lng, 'store' AS category, 'business' AS kind, 800 AS radius_m FROM live_elements WHERE coalesce(tags['shop'] = 'supermarket', false) OR coalesce(tags['shop'] = 'convenience', false) OR coalesce(tags['shop'] = 'department_store', false)
    UNION ALL
    SELECT element_type, element_id, lat, lng, 'school' AS category, 'business' AS kind, 800 AS radius_m FROM live_elements WHERE coalesce(tags['amenity'] = 'school', false)
    UNION ALL
    SELECT element_type, element_id, lat, lng, 'lodging' AS category, 'business' AS kind, 800 AS radius_m FROM live_elements WHERE coalesce(tags['tourism'] = 'hotel', false) OR coalesce(tags['tourism'] = 'guest_house', false) OR coalesce(tags['tourism'] = 'hostel', false)
    UNION ALL
    SELECT element_type, element_id, lat, lng, 'bar' AS category, 'business' AS kind, 800 AS radius_m FROM live_elements WHERE coalesce(tags['amenity'] = 'bar', false) OR coalesce(tags['amenity'] = 'pub', false)
    UNION ALL
    SELECT element_type, element_id, lat, lng, 'night_club' AS category, 'business' AS kind, 800 AS radius_m FROM live_elements WHERE coalesce(tags['amenity'] = 'nightclub', false)
),
infra_pairs AS (
    SELECT s.site_id, p.category
    FROM valid_sites s JOIN classified p
      ON p.kind = 'infrastructure' AND p.lat IS NOT NULL AND p.lng IS NOT NULL
     AND abs(p.lat - s.lat) <= 0.05
     AND 2 * 6371000.0 * asin(sqrt(least(1.0, pow(sin(radians(p.lat - s.lat) / 2), 2) + cos(radians(s.lat)) * cos(radians(p.lat)) * pow(sin(radians(p.lng - s.lng) / 2), 2)))) <= p.radius_m
),
infrastructure AS (
    SELECT s.site_id, coalesce(c.railway_stations, 0)::BIGINT AS railway_stations, coalesce(c.metro_stations, 0)::BIGINT AS metro_stations, coalesce(c.bus_stops, 0)::BIGINT AS bus_stops, coalesce(c.colleges, 0)::BIGINT AS colleges, coalesce(c.schools, 0)::BIGINT AS schools, coalesce(c.offices, 0)::BIGINT AS offices, coalesce(c.malls, 0)::BIGINT AS malls, coalesce(c.hospitals, 0)::BIGINT AS hospitals, coalesce(c.parking_lots, 0)::BIGINT AS parking_lots, coalesce(c.tourist_spots, 0)::BIGINT AS tourist_spots, coalesce(c.existing_cafes, 0)::BIGINT AS existing_cafes, coalesce(c.existing_restaurants, 0)::BIGINT AS existing_restaurants, coalesce(c.existing_gyms, 0)::BIGINT AS existing_gyms
    FROM valid_sites s LEFT JOIN (
        SELECT site_id,
        count(*) FILTER (WHERE p.category = 'railway_stations') AS railway_stations,
        count(*) FILTER (WHERE p.category = 'metro_stations') AS metro_stations,
        count(*) FILTER (WHERE p.category = 'bus_stops') AS bus_stops,
        count(*) FILTER (WHERE p.category = 'colleges') AS colleges,
        count(*) FILTER (WHERE p.category = 'schools') AS schools,
        count(*) FILTER (WHERE p.category = 'offices') AS offices,
        count(*) FILTER (WHERE p.category = 'malls') AS malls,
        count(*) FILTER (WHERE p.category = 'hospitals') AS hospitals,
        count(*) FILTER (WHERE p.category = 'parking_lots') AS parking_lots,
        count(*) FILTER (WHERE p.category = 'tourist_spots') AS tourist_spots,
        count(*) FILTER (WHERE p.category = 'existing_cafes') AS existing_cafes,
        count(*) FILTER (WHERE p.category = 'existing_restaurants') AS existing_restaurants,
        count(*) FILTER (WHERE p.category = 'existing_gyms') AS existing_gyms
        FROM infra_pairs p GROUP BY site_id) c ON c.site_id = s.site_id
),
current_places AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY place_id ORDER BY fetched_at DESC) AS rn
        FROM rated_places)
    WHERE rn = 1
),
business_types AS (
    SELECT * FROM (VALUES ('restaurant', 0), ('cafe', 1), ('gym', 2), ('pharmacy', 3), ('beauty_salon', 4), ('store', 5), ('school', 6), ('lodging', 7), ('bar', 8), ('night_club', 9)) t(business_type, type_order)
),
place_types AS (
    SELECT DISTINCT p.place_id, p.lat, p.lng, p.rating, t.business_type
    FROM current_places p, business_types t
    WHERE list_contains(p.types, t.business_type) AND p.lat IS NOT NULL AND p.lng IS NOT NULL
),
rated_pairs AS (
    SELECT s.site_id, p.business_type, count(*) AS cnt, sum(p.rating::DECIMAL(20,9))::DOUBLE / count(p.rating)::DOUBLE AS mean_rating
    FROM valid_sites s JOIN place_types p
      ON abs(p.lat - s.lat) <= 0.05 AND 2 * 6371000.0 * asin(sqrt(least(1.0, pow(sin(radians(p.lat - s.lat) / 2), 2) + cos(radians(s.lat)) * cos(radians(p.lat)) * pow(sin(radians(p.lng - s.lng) / 2), 2)))) <= 800
    GROUP BY s.site_id, p.business_type
),
supply_raw AS (
    SELECT s.site_id, t.business_type, coalesce(r.cnt, 0)::BIGINT AS count,
           CASE WHEN coalesce(r.cnt, 0) = 0 THEN 0.0 ELSE coalesce(r.mean_rating, 3.5) END AS r
    FROM valid_sites s CROSS JOIN business_types t
    LEFT JOIN rated_pairs r ON r.site_id = s.site_id AND r.business_type = t.business_type
),
supply_v AS (
    SELECT site_id, business_type, count,
           round_even(r * 100.0, 0) / 100.0 + 0.0 AS rating,
           round_even((CASE WHEN count > 0 THEN count * r * ln(count + 1.0) ELSE 0.0 END) * 100.0, 0) / 100.0 + 0.0 AS viability
    FROM supply_raw
),
supply AS (
    SELECT v.site_id, v.business_type, v.count, v.rating, v.viability,
           coalesce(round_even(CASE WHEN m.top <> 0 THEN 100.0 * v.viability / m.top END * 10.0, 0) / 10.0 + 0.0, 0.0) AS viability_norm
    FROM supply_v v JOIN (SELECT business_type, max(viability) AS top FROM supply_v GROUP BY business_type) m
      USING (business_type)
),
supply_wide AS (
    SELECT site_id,
        max(count) FILTER (WHERE business_type = 'restaurant') AS restaurant_count,
        max(rating) FILTER (WHERE business_type = 'restaurant') AS restaurant_rating,
        max(viability) FILTER (WHERE business_type = 'restaurant') AS restaurant_viability,
        max(viability_norm) FILTER (WHERE business_type = 'restaurant') AS restaurant_viability_norm,
        max(count) FILTER (WHERE business_type = 'cafe') AS cafe_count,
        max(rating) FILTER (WHERE business_type = 'cafe') AS cafe_rating,
        max(viability) FILTER (WHERE business_type = 'cafe') AS cafe_viability,
        max(viability_norm) FILTER (WHERE business_type = 'cafe') AS cafe_viability_norm,
        max(count) FILTER (WHERE business_type = 'gym') AS gym_count,
        max(rating) FILTER (WHERE business_type = 'gym') AS gym_rating,
        max(viability) FILTER (WHERE business_type = 'gym') AS gym_viability,
        max(viability_norm) FILTER (WHERE business_type = 'gym') AS gym_viability_norm,
        max(count) FILTER (WHERE business_type = 'pharmacy') AS pharmacy_count,
        max(rating) FILTER (WHERE business_type = 'pharmacy') AS pharmacy_rating,
        max(viability) FILTER (WHERE business_type = 'pharmacy') AS pharmacy_viability,
        max(viability_norm) FILTER (WHERE business_type = 'pharmacy') AS pharmacy_viability_norm,
        max(count) FILTER (WHERE business_type = 'beauty_salon') AS beauty_salon_count,
        max(rating) FILTER (WHERE business_type = 'beauty_salon') AS beauty_salon_rating,
        max(viability) FILTER (WHERE business_type = 'beauty_salon') AS beauty_salon_viability,
        max(viability_norm) FILTER (WHERE business_type = 'beauty_salon') AS beauty_salon_viability_norm,
        max(count) FILTER (WHERE business_type = 'store') AS store_count,
        max(rating) FILTER (WHERE business_type = 'store') AS store_rating,
        max(viability) FILTER (WHERE business_type = 'store') AS store_viability,
        max(viability_norm) FILTER (WHERE business_type = 'store') AS store_viability_norm,
        max(count) FILTER (WHERE business_type = 'school') AS school_count,
        max(rating) FILTER (WHERE business_type = 'school') AS school_rating,
        max(viability) FILTER (WHERE business_type = 'school') AS school_viability,
        max(viability_norm) FILTER (WHERE business_type = 'school') AS school_viability_norm,
        max(count) FILTER (WHERE business_type = 'lodging') AS lodging_count,
        max(rating) FILTER (WHERE business_type = 'lodging') AS lodging_rating,
        max(viability) FILTER (WHERE business_type = 'lodging') AS lodging_viability,
        max(viability_norm) FILTER (WHERE business_type = 'lodging') AS lodging_viability_norm,
        max(count) FILTER (WHERE business_type = 'bar') AS bar_count,
        max(rating) FILTER (WHERE business_type = 'bar') AS bar_rating,
        max(viability) FILTER (WHERE business_type = 'bar') AS bar_viability,
        max(viability_norm) FILTER (WHERE business_type = 'bar') AS bar_viability_norm,
        max(count) FILTER (WHERE business_type = 'night_club') AS night_club_count,
        max(rating) FILTER (WHERE business_type = 'night_club') AS night_club_rating,
        max(viability) FILTER (WHERE business_type = 'night_club') AS night_club_viability,
        max(viability_norm) FILTER (WHERE business_type = 'night_club') AS night_club_viability_norm
    FROM supply GROUP BY site_id
),
rent AS (
    SELECT s.site_id, s.name,
           (CASE WHEN sr.rate IS NOT NULL AND sr.rate <> 0 THEN sr.rate
                 WHEN zr.zone IS NOT NULL THEN zr.reckoner_rate
                 ELSE 12000 END)::BIGINT AS reckoner_rate
    FROM valid_sites s
    LEFT JOIN (SELECT name, max(reckoner_rate) AS rate FROM site_rates GROUP BY name) sr ON sr.name = s.name
    LEFT JOIN zone_rates zr ON zr.zone = s.zone
),
rent_features AS (
    SELECT site_id, name, reckoner_rate,
           round_even(reckoner_rate * 0.005 * 10.0, 0) / 10.0 + 0.0 AS est_rent_sqft,
           CASE WHEN round_even(reckoner_rate * 0.005 * 10.0, 0) / 10.0 < 80 THEN 'budget'
                WHEN round_even(reckoner_rate * 0.005 * 10.0, 0) / 10.0 <= 150 THEN 'moderate'
                WHEN round_even(reckoner_rate * 0.005 * 10.0, 0) / 10.0 <= 280 THEN 'premium'
                ELSE 'luxury' END AS rent_tier
    FROM rent
),
merged_all AS (
    SELECT s.site_id, s.name, s.ward, s.lat, s.lng, s.zone, railway_stations, metro_stations, bus_stops, colleges, schools, offices, malls, hospitals, parking_lots, tourist_spots, existing_cafes, existing_restaurants, existing_gyms, restaurant_count, restaurant_rating, restaurant_viability, restaurant_viability_norm, cafe_count, cafe_rating, cafe_viability, cafe_viability_norm, gym_count, gym_rating, gym_viability, gym_viability_norm, pharmacy_count, pharmacy_rating, pharmacy_viability, pharmacy_viability_norm, beauty_salon_count, beauty_salon_rating, beauty_salon_viability, beauty_salon_viability_norm, store_count, store_rating, store_viability, store_viability_norm, school_count, school_rating, school_viability, school_viability_norm, lodging_count, lodging_rating, lodging_viability, lodging_viability_norm, bar_count, bar_rating, bar_viability, bar_viability_norm, night_club_count, night_club_rating, night_club_viability, night_club_viability_norm, reckoner_rate, est_rent_sqft, rf.rent_tier
    FROM valid_sites s
    LEFT JOIN infrastructure USING (site_id)
    LEFT JOIN supply_wide USING (site_id)
    LEFT JOIN rent_features rf USING (site_id)
),
merged AS (
    SELECT m.site_id, m.name, m.ward, m.lat, m.lng, m.zone, m.railway_stations::DOUBLE AS railway_stations, m.metro_stations::DOUBLE AS metro_stations, m.bus_stops::DOUBLE AS bus_stops, m.colleges::DOUBLE AS colleges, m.schools::DOUBLE AS schools, m.offices::DOUBLE AS offices, m.malls::DOUBLE AS malls, m.hospitals::DOUBLE AS hospitals, m.parking_lots::DOUBLE AS parking_lots, m.tourist_spots::DOUBLE AS tourist_spots, m.existing_cafes::DOUBLE AS existing_cafes, m.existing_restaurants::DOUBLE AS existing_restaurants, m.existing_gyms::DOUBLE AS existing_gyms, m.restaurant_count::DOUBLE AS restaurant_count, m.restaurant_rating::DOUBLE AS restaurant_rating, m.restaurant_viability::DOUBLE AS restaurant_viability, m.restaurant_viability_norm::DOUBLE AS restaurant_viability_norm, m.cafe_count::DOUBLE AS cafe_count, m.cafe_rating::DOUBLE AS cafe_rating, m.cafe_viability::DOUBLE AS cafe_viability, m.cafe_viability_norm::DOUBLE AS cafe_viability_norm, m.gym_count::DOUBLE AS gym_count, m.gym_rating::DOUBLE AS gym_rating, m.gym_viability::DOUBLE AS gym_viability, m.gym_viability_norm::DOUBLE AS gym_viability_norm, m.pharmacy_count::DOUBLE AS pharmacy_count, m.pharmacy_rating::DOUBLE AS pharmacy_rating, m.pharmacy_viability::DOUBLE AS pharmacy_viability, m.pharmacy_viability_norm::DOUBLE AS pharmacy_viability_norm, m.beauty_salon_count::DOUBLE AS beauty_salon_count, m.beauty_salon_rating::DOUBLE AS beauty_salon_rating, m.beauty_salon_viability::DOUBLE AS beauty_salon_viability, m.beauty_salon_viability_norm::DOUBLE AS beauty_salon_viability_norm, m.store_count::DOUBLE AS store_count, m.store_rating::DOUBLE AS store_rating, m.store_viability::DOUBLE AS store_viability, m.store_viability_norm::DOUBLE AS store_viability_norm, m.school_count::DOUBLE AS school_count, m.school_rating::DOUBLE AS school_rating, m.school_viability::DOUBLE AS school_viability, m.school_viability_norm::DOUBLE AS school_viability_norm, m.lodging_count::DOUBLE AS lodging_count, m.lodging_rating::DOUBLE AS lodging_rating, m.lodging_viability::DOUBLE AS lodging_viability, m.lodging_viability_norm::DOUBLE AS lodging_viability_norm, m.bar_count::DOUBLE AS bar_count, m.bar_rating::DOUBLE AS bar_rating, m.bar_viability::DOUBLE AS bar_viability, m.bar_viability_norm::DOUBLE AS bar_viability_norm, m.night_club_count::DOUBLE AS night_club_count, m.night_club_rating::DOUBLE AS night_club_rating, m.night_club_viability::DOUBLE AS night_club_viability, m.night_club_viability_norm::DOUBLE AS night_club_viability_norm, m.reckoner_rate::DOUBLE AS reckoner_rate, m.est_rent_sqft::DOUBLE AS est_rent_sqft, m.rent_tier,
           ((m.railway_stations IS NULL)::INT + (m.metro_stations IS NULL)::INT + (m.bus_stops IS NULL)::INT + (m.colleges IS NULL)::INT + (m.schools IS NULL)::INT + (m.offices IS NULL)::INT + (m.malls IS NULL)::INT + (m.hospitals IS NULL)::INT + (m.parking_lots IS NULL)::INT + (m.tourist_spots IS NULL)::INT + (m.existing_cafes IS NULL)::INT + (m.existing_restaurants IS NULL)::INT + (m.existing_gyms IS NULL)::INT + (m.restaurant_count IS NULL)::INT + (m.restaurant_rating IS NULL)::INT + (m.restaurant_viability IS NULL)::INT + (m.restaurant_viability_norm IS NULL)::INT + (m.cafe_count IS NULL)::INT + (m.cafe_rating IS NULL)::INT + (m.cafe_viability IS NULL)::INT + (m.cafe_viability_norm IS NULL)::INT + (m.gym_count IS NULL)::INT + (m.gym_rating IS NULL)::INT + (m.gym_viability IS NULL)::INT + (m.gym_viability_norm IS NULL)::INT + (m.pharmacy_count IS NULL)::INT + (m.pharmacy_rating IS NULL)::INT + (m.pharmacy_viability IS NULL)::INT + (m.pharmacy_viability_norm IS NULL)::INT + (m.beauty_salon_count IS NULL)::INT + (m.beauty_salon_rating IS NULL)::INT + (m.beauty_salon_viability IS NULL)::INT + (m.beauty_salon_viability_norm IS NULL)::INT + (m.store_count IS NULL)::INT + (m.store_rating IS NULL)::INT + (m.store_viability IS NULL)::INT + (m.store_viability_norm IS NULL)::INT + (m.school_count IS NULL)::INT + (m.school_rating IS NULL)::INT + (m.school_viability IS NULL)::INT + (m.school_viability_norm IS NULL)::INT + (m.lodging_count IS NULL)::INT + (m.lodging_rating IS NULL)::INT + (m.lodging_viability IS NULL)::INT + (m.lodging_viability_norm IS NULL)::INT + (m.bar_count IS NULL)::INT + (m.bar_rating IS NULL)::INT + (m.bar_viability IS NULL)::INT + (m.bar_viability_norm IS NULL)::INT + (m.night_club_count IS NULL)::INT + (m.night_club_rating IS NULL)::INT + (m.night_club_viability IS NULL)::INT + (m.night_club_viability_norm IS NULL)::INT + (m.reckoner_rate IS NULL)::INT + (m.est_rent_sqft IS NULL)::INT)::BIGINT AS missing
    FROM merged_all m
),
filled AS (
    SELECT * EXCLUDE (missing) FROM merged WHERE missing <= 22
),
footfall_bounds AS (
    SELECT
        min(coalesce(railway_stations, 0.0) + coalesce(metro_stations, 0.0)) AS min_rail, max(coalesce(railway_stations, 0.0) + coalesce(metro_stations, 0.0)) AS max_rail,
        min(coalesce(offices, 0.0)) AS min_offices, max(coalesce(offices, 0.0)) AS max_offices,
        min(coalesce(colleges, 0.0) + coalesce(schools, 0.0)) AS min_study, max(coalesce(colleges, 0.0) + coalesce(schools, 0.0)) AS max_study,
        min(coalesce(malls, 0.0)) AS min_malls, max(coalesce(malls, 0.0)) AS max_malls,
        min(coalesce(tourist_spots, 0.0)) AS min_tourist_spots, max(coalesce(tourist_spots, 0.0)) AS max_tourist_spots,
        min(coalesce(colleges, 0.0)) AS min_colleges, max(coalesce(colleges, 0.0)) AS max_colleges,
        min(coalesce(bus_stops, 0.0)) AS min_bus_stops, max(coalesce(bus_stops, 0.0)) AS max_bus_stops
    FROM filled
),
features AS (
    SELECT f.*,
        round_even((0.3 * coalesce(CASE WHEN b.max_rail > b.min_rail THEN ((coalesce(railway_stations, 0.0) + coalesce(metro_stations, 0.0)) - b.min_rail) / (b.max_rail - b.min_rail) * 100.0 ELSE 0.0 END, 0.0) + 0.25 * coalesce(CASE WHEN b.max_offices > b.min_offices THEN ((coalesce(offices, 0.0)) - b.min_offices) / (b.max_offices - b.min_offices) * 100.0 ELSE 0.0 END, 0.0) + 0.2 * coalesce(CASE WHEN b.max_study > b.min_study THEN ((coalesce(colleges, 0.0) + coalesce(schools, 0.0)) - b.min_study) / (b.max_study - b.min_study) * 100.0 ELSE 0.0 END, 0.0) + 0.15 * coalesce(CASE WHEN b.max_malls > b.min_malls THEN ((coalesce(malls, 0.0)) - b.min_malls) / (b.max_malls - b.min_malls) * 100.0 ELSE 0.0 END, 0.0) + 0.1 * coalesce(CASE WHEN b.max_tourist_spots > b.min_tourist_spots THEN ((coalesce(tourist_spots, 0.0)) - b.min_tourist_spots) / (b.max_tourist_spots - b.min_tourist_spots) * 100.0 ELSE 0.0 END, 0.0)) * 10.0, 0) / 10.0 + 0.0 AS overall_footfall,
        round_even((0.4 * coalesce(CASE WHEN b.max_offices > b.min_offices THEN ((coalesce(offices, 0.0)) - b.min_offices) / (b.max_offices - b.min_offices) * 100.0 ELSE 0.0 END, 0.0) + 0.3 * coalesce(CASE WHEN b.max_rail > b.min_rail THEN ((coalesce(railway_stations, 0.0) + coalesce(metro_stations, 0.0)) - b.min_rail) / (b.max_rail - b.min_rail) * 100.0 ELSE 0.0 END, 0.0) + 0.2 * coalesce(CASE WHEN b.max_colleges > b.min_colleges THEN ((coalesce(colleges, 0.0)) - b.min_colleges) / (b.max_colleges - b.min_colleges) * 100.0 ELSE 0.0 END, 0.0) + 0.1 * coalesce(CASE WHEN b.max_bus_stops > b.min_bus_stops THEN ((coalesce(bus_stops, 0.0)) - b.min_bus_stops) / (b.max_bus_stops - b.min_bus_stops) * 100.0 ELSE 0.0 END, 0.0)) * 10.0, 0) / 10.0 + 0.0 AS morning_footfall,
        round_even((0.4 * coalesce(CASE WHEN b.max_malls > b.min_malls THEN ((coalesce(malls, 0.0)) - b.min_malls) / (b.max_malls - b.min_malls) * 100.0 ELSE 0.0 END, 0.0) + 0.3 * coalesce(CASE WHEN b.max_offices > b.min_offices THEN ((coalesce(offices, 0.0)) - b.min_offices) / (b.max_offices - b.min_offices) * 100.0 ELSE 0.0 END, 0.0) + 0.2 * coalesce(CASE WHEN b.max_tourist_spots > b.min_tourist_spots THEN ((coalesce(tourist_spots, 0.0)) - b.min_tourist_spots) / (b.max_tourist_spots - b.min_tourist_spots) * 100.0 ELSE 0.0 END, 0.0) + 0.1 * coalesce(CASE WHEN b.max_colleges > b.min_colleges THEN ((coalesce(colleges, 0.0)) - b.min_colleges) / (b.max_colleges - b.min_colleges) * 100.0 ELSE 0.0 END, 0.0)) * 10.0, 0) / 10.0 + 0.0 AS afternoon_footfall,
        round_even((0.4 * coalesce(CASE WHEN b.max_malls > b.min_malls THEN ((coalesce(malls, 0.0)) - b.min_malls) / (b.max_malls - b.min_malls) * 100.0 ELSE 0.0 END, 0.0) + 0.3 * coalesce(CASE WHEN b.max_tourist_spots > b.min_tourist_spots THEN ((coalesce(tourist_spots, 0.0)) - b.min_tourist_spots) / (b.max_tourist_spots - b.min_tourist_spots) * 100.0 ELSE 0.0 END, 0.0) + 0.2 * coalesce(CASE WHEN b.max_offices > b.min_offices THEN ((coalesce(offices, 0.0)) - b.min_offices) / (b.max_offices - b.min_offices) * 100.0 ELSE 0.0 END, 0.0) + 0.1 * coalesce(CASE WHEN b.max_rail > b.min_rail THEN ((coalesce(railway_stations, 0.0) + coalesce(metro_stations, 0.0)) - b.min_rail) / (b.max_rail - b.min_rail) * 100.0 ELSE 0.0 END, 0.0)) * 10.0, 0) / 10.0 + 0.0 AS evening_footfall,
        round_even((0.5 * coalesce(CASE WHEN b.max_offices > b.min_offices THEN ((coalesce(offices, 0.0)) - b.min_offices) / (b.max_offices - b.min_offices) * 100.0 ELSE 0.0 END, 0.0) + 0.3 * coalesce(CASE WHEN b.max_rail > b.min_rail THEN ((coalesce(railway_stations, 0.0) + coalesce(metro_stations, 0.0)) - b.min_rail) / (b.max_rail - b.min_rail) * 100.0 ELSE 0.0 END, 0.0) + 0.2 * coalesce(CASE WHEN b.max_bus_stops > b.min_bus_stops THEN ((coalesce(bus_stops, 0.0)) - b.min_bus_stops) / (b.max_bus_stops - b.min_bus_stops) * 100.0 ELSE 0.0 END, 0.0)) * 10.0, 0) / 10.0 + 0.0 AS office_hr_footfall,
        round_even((0.5 * coalesce(CASE WHEN b.max_malls > b.min_malls THEN ((coalesce(malls, 0.0)) - b.min_malls) / (b.max_malls - b.min_malls) * 100.0 ELSE 0.0 END, 0.0) + 0.3 * coalesce(CASE WHEN b.max_tourist_spots > b.min_tourist_spots THEN ((coalesce(tourist_spots, 0.0)) - b.min_tourist_spots) / (b.max_tourist_spots - b.min_tourist_spots) * 100.0 ELSE 0.0 END, 0.0) + 0.2 * coalesce(CASE WHEN b.max_colleges > b.min_colleges THEN ((coalesce(colleges, 0.0)) - b.min_colleges) / (b.max_colleges - b.min_colleges) * 100.0 ELSE 0.0 END, 0.0)) * 10.0, 0) / 10.0 + 0.0 AS weekend_footfall
    FROM filled f CROSS JOIN footfall_bounds b
),
market_long AS (
    SELECT f.site_id, f.name, f.zone, f.rent_tier, t.business_type, t.type_order,
           coalesce(f.overall_footfall, 0.0) AS overall_footfall,
           coalesce(f.est_rent_sqft, 0.0) AS rent,
           coalesce(CASE t.business_type WHEN 'restaurant' THEN f.restaurant_count WHEN 'cafe' THEN f.cafe_count WHEN 'gym' THEN f.gym_count WHEN 'pharmacy' THEN f.pharmacy_count WHEN 'beauty_salon' THEN f.beauty_salon_count WHEN 'store' THEN f.store_count WHEN 'school' THEN f.school_count WHEN 'lodging' THEN f.lodging_count WHEN 'bar' THEN f.bar_count WHEN 'night_club' THEN f.night_club_count END, 0.0)::DOUBLE AS count,
           coalesce(CASE t.business_type WHEN 'restaurant' THEN f.restaurant_viability_norm WHEN 'cafe' THEN f.cafe_viability_norm WHEN 'gym' THEN f.gym_viability_norm WHEN 'pharmacy' THEN f.pharmacy_viability_norm WHEN 'beauty_salon' THEN f.beauty_salon_viability_norm WHEN 'store' THEN f.store_viability_norm WHEN 'school' THEN f.school_viability_norm WHEN 'lodging' THEN f.lodging_viability_norm WHEN 'bar' THEN f.bar_viability_norm WHEN 'night_club' THEN f.night_club_viability_norm END, 0.0)::DOUBLE AS viability_norm,
           CASE t.business_type WHEN 'restaurant' THEN 6.0 WHEN 'cafe' THEN 3.5 WHEN 'gym' THEN 2.5 WHEN 'pharmacy' THEN 4.0 WHEN 'beauty_salon' THEN 2.0 WHEN 'store' THEN 5.5 WHEN 'school' THEN 8.0 WHEN 'lodging' THEN 7.0 WHEN 'bar' THEN 5.0 WHEN 'night_club' THEN 6.5 END::DOUBLE AS revenue_rate,
           CASE t.business_type WHEN 'restaurant' THEN 800.0 WHEN 'cafe' THEN 500.0 WHEN 'gym' THEN 1500.0 WHEN 'pharmacy' THEN 300.0 WHEN 'beauty_salon' THEN 400.0 WHEN 'store' THEN 600.0 WHEN 'school' THEN 2000.0 WHEN 'lodging' THEN 3000.0 WHEN 'bar' THEN 700.0 WHEN 'night_club' THEN 1200.0 END::DOUBLE AS area
    FROM features f CROSS JOIN business_types t
),
market_bounds AS (
    SELECT min(coalesce(overall_footfall, 0.0)) AS lo, max(coalesce(overall_footfall, 0.0)) AS hi FROM features
),
market_rows AS (
    SELECT l.*,
           round_even(l.count / (l.overall_footfall + 1.0) * 1000.0, 0) / 1000.0 + 0.0 AS saturation,
           CASE WHEN b.hi > b.lo THEN 0.5 + (l.overall_footfall - b.lo) / (b.hi - b.lo) ELSE 1.0 END AS footfall_multiplier
    FROM market_long l CROSS JOIN market_bounds b
),
market_econ AS (
    SELECT *,
           round_even(viability_norm / 100.0 * revenue_rate * footfall_multiplier * 100.0, 0) / 100.0 + 0.0 AS est_revenue_lakhs,
           round_even(rent * area / 100000.0 * 100.0, 0) / 100.0 + 0.0 AS est_rent_cost_lakhs
    FROM market_rows
),
tag_stats AS (
    SELECT business_type, count(*) AS sites,
           quantile_cont(viability_norm, 0.5) AS med,
           quantile_cont(saturation, 0.25) AS q25,
           quantile_cont(saturation, 0.75) AS q75
    FROM market_econ GROUP BY business_type
),
enriched AS (
    SELECT e.site_id, e.name, e.zone, e.rent_tier, e.business_type, e.type_order, e.count, e.viability_norm,
           e.overall_footfall, e.saturation, e.footfall_multiplier, e.est_revenue_lakhs, e.est_rent_cost_lakhs,
           CASE WHEN e.est_rent_cost_lakhs > 0
                THEN round_even((e.est_revenue_lakhs - e.est_rent_cost_lakhs) / e.est_rent_cost_lakhs * 100.0 * 10.0, 0) / 10.0 + 0.0
                ELSE 0.0 END AS est_roi_pct,
           CASE WHEN s.med IS NULL THEN 'Unknown'
                WHEN e.viability_norm >= s.med AND e.saturation <= s.q25 THEN 'Blue Ocean'
                WHEN e.viability_norm < s.med AND e.saturation >= s.q75 THEN 'Saturated'
                WHEN e.viability_norm >= s.med AND e.saturation > s.q25 THEN 'Growing'
                ELSE 'Low Demand' END AS market_tag
    FROM market_econ e LEFT JOIN tag_stats s USING (business_type)
),
peer_stats AS (
    SELECT
        avg(coalesce(railway_stations, 0.0)) AS m_railway_stations, stddev_pop(coalesce(railway_stations, 0.0)) AS s_railway_stations,
        avg(coalesce(metro_stations, 0.0)) AS m_metro_stations, stddev_pop(coalesce(metro_stations, 0.0)) AS s_metro_stations,
        avg(coalesce(bus_stops, 0.0)) AS m_bus_stops, stddev_pop(coalesce(bus_stops, 0.0)) AS s_bus_stops,
        avg(coalesce(colleges, 0.0)) AS m_colleges, stddev_pop(coalesce(colleges, 0.0)) AS s_colleges,
        avg(coalesce(schools, 0.0)) AS m_schools, stddev_pop(coalesce(schools, 0.0)) AS s_schools,
        avg(coalesce(offices, 0.0)) AS m_offices, stddev_pop(coalesce(offices, 0.0)) AS s_offices,
        avg(coalesce(malls, 0.0)) AS m_malls, stddev_pop(coalesce(malls, 0.0)) AS s_malls,
        avg(coalesce(hospitals, 0.0)) AS m_hospitals, stddev_pop(coalesce(hospitals, 0.0)) AS s_hospitals,
        avg(coalesce(parking_lots, 0.0)) AS m_parking_lots, stddev_pop(coalesce(parking_lots, 0.0)) AS s_parking_lots,
        avg(coalesce(tourist_spots, 0.0)) AS m_tourist_spots, stddev_pop(coalesce(tourist_spots, 0.0)) AS s_tourist_spots,
        avg(coalesce(est_rent_sqft, 0.0)) AS m_est_rent_sqft, stddev_pop(coalesce(est_rent_sqft, 0.0)) AS s_est_rent_sqft
    FROM features
),
peer_z AS (
    SELECT f.site_id, f.zone,
        CASE WHEN s.s_railway_stations IS NULL OR s.s_railway_stations = 0 THEN 0.0 ELSE (coalesce(f.railway_stations, 0.0) - s.m_railway_stations) / s.s_railway_stations END AS z_railway_stations,
        CASE WHEN s.s_metro_stations IS NULL OR s.s_metro_stations = 0 THEN 0.0 ELSE (coalesce(f.metro_stations, 0.0) - s.m_metro_stations) / s.s_metro_stations END AS z_metro_stations,
        CASE WHEN s.s_bus_stops IS NULL OR s.s_bus_stops = 0 THEN 0.0 ELSE (coalesce(f.bus_stops, 0.0) - s.m_bus_stops) / s.s_bus_stops END AS z_bus_stops,
        CASE WHEN s.s_colleges IS NULL OR s.s_colleges = 0 THEN 0.0 ELSE (coalesce(f.colleges, 0.0) - s.m_colleges) / s.s_colleges END AS z_colleges,
        CASE WHEN s.s_schools IS NULL OR s.s_schools = 0 THEN 0.0 ELSE (coalesce(f.schools, 0.0) - s.m_schools) / s.s_schools END AS z_schools,
        CASE WHEN s.s_offices IS NULL OR s.s_offices = 0 THEN 0.0 ELSE (coalesce(f.offices, 0.0) - s.m_offices) / s.s_offices END AS z_offices,
        CASE WHEN s.s_malls IS NULL OR s.s_malls = 0 THEN 0.0 ELSE (coalesce(f.malls, 0.0) - s.m_malls) / s.s_malls END AS z_malls,
        CASE WHEN s.s_hospitals IS NULL OR s.s_hospitals = 0 THEN 0.0 ELSE (coalesce(f.hospitals, 0.0) - s.m_hospitals) / s.s_hospitals END AS z_hospitals,
        CASE WHEN s.s_parking_lots IS NULL OR s.s_parking_lots = 0 THEN 0.0 ELSE (coalesce(f.parking_lots, 0.0) - s.m_parking_lots) / s.s_parking_lots END AS z_parking_lots,
        CASE WHEN s.s_tourist_spots IS NULL OR s.s_tourist_spots = 0 THEN 0.0 ELSE (coalesce(f.tourist_spots, 0.0) - s.m_tourist_spots) / s.s_tourist_spots END AS z_tourist_spots,
        CASE WHEN s.s_est_rent_sqft IS NULL OR s.s_est_rent_sqft = 0 THEN 0.0 ELSE (coalesce(f.est_rent_sqft, 0.0) - s.m_est_rent_sqft) / s.s_est_rent_sqft END AS z_est_rent_sqft
    FROM features f CROSS JOIN peer_stats s
),
peer_pairs AS (
    SELECT a.site_id, b.site_id AS peer_id, b.zone AS peer_zone, sqrt(pow(a.z_railway_stations - b.z_railway_stations, 2) + pow(a.z_metro_stations - b.z_metro_stations, 2) + pow(a.z_bus_stops - b.z_bus_stops, 2) + pow(a.z_colleges - b.z_colleges, 2) + pow(a.z_schools - b.z_schools, 2) + pow(a.z_offices - b.z_offices, 2) + pow(a.z_malls - b.z_malls, 2) + pow(a.z_hospitals - b.z_hospitals, 2) + pow(a.z_parking_lots - b.z_parking_lots, 2) + pow(a.z_tourist_spots - b.z_tourist_spots, 2) + pow(a.z_est_rent_sqft - b.z_est_rent_sqft, 2)) AS d
    FROM peer_z a JOIN peer_z b ON a.site_id <> b.site_id
),
peer_edges AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY round_even(d * 1e9, 0), peer_id) AS rank
        FROM peer_pairs)
    WHERE rank <= 8
),
site_counts AS (
    SELECT f.site_id, t.business_type, t.type_order,
           CASE t.business_type WHEN 'restaurant' THEN coalesce(f.restaurant_count, 0.0) WHEN 'cafe' THEN coalesce(f.cafe_count, 0.0) WHEN 'gym' THEN coalesce(f.gym_count, 0.0) WHEN 'pharmacy' THEN coalesce(f.pharmacy_count, 0.0) WHEN 'beauty_salon' THEN coalesce(f.beauty_salon_count, 0.0) WHEN 'store' THEN coalesce(f.store_count, 0.0) WHEN 'school' THEN coalesce(f.school_count, 0.0) WHEN 'lodging' THEN coalesce(f.lodging_count, 0.0) WHEN 'bar' THEN coalesce(f.bar_count, 0.0) WHEN 'night_club' THEN coalesce(f.night_club_count, 0.0) END::DOUBLE AS count
    FROM features f CROSS JOIN business_types t
),
peer_means AS (
    SELECT o.site_id, o.business_type, o.type_order, o.count, avg(p.count) AS peer_mean
    FROM site_counts o
    JOIN peer_edges e ON e.site_id = o.site_id
    JOIN site_counts p ON p.site_id = e.peer_id AND p.business_type = o.business_type
    GROUP BY o.site_id, o.business_type, o.type_order, o.count
),
peer_gaps AS (
    SELECT site_id, business_type, type_order, count,
           round_even(peer_mean * 10.0, 0) / 10.0 + 0.0 AS expected_count,
           round_even((peer_mean - count) * 10.0, 0) / 10.0 + 0.0 AS gap
    FROM peer_means
),
peer_validation AS (
    SELECT m.business_type,
           round_even(avg(abs(m.peer_mean - m.count)) * 100.0, 0) / 100.0 + 0.0 AS loo_mae,
           round_even(avg(abs(g.gm - m.count)) * 100.0, 0) / 100.0 + 0.0 AS baseline_mae,
           avg(abs(m.peer_mean - m.count)) < avg(abs(g.gm - m.count)) AS beats_baseline
    FROM peer_means m JOIN (SELECT business_type, avg(count) AS gm FROM site_counts GROUP BY business_type) g
      USING (business_type)
    GROUP BY m.business_type
)
