-- Per zone and feature: non-null values and their median (zones here hold at most 100 values, so exact).
WITH long AS (
    SELECT zone, 'railway_stations' AS feature, railway_stations::DOUBLE AS value FROM merged WHERE missing <= 22 AND zone IS NOT NULL
    UNION ALL SELECT zone, 'metro_stations' AS feature, metro_stations::DOUBLE AS value FROM merged WHERE missing <= 22 AND zone IS NOT NULL
    UNION ALL SELECT zone, 'bus_stops' AS feature, bus_stops::DOUBLE AS value FROM merged WHERE missing <= 22 AND zone IS NOT NULL
    UNION ALL SELECT zone, 'colleges' AS feature, colleges::DOUBLE AS value FROM merged WHERE missing <= 22 AND zone IS NOT NULL
    UNION ALL SELECT zone, 'schools' AS feature, schools::DOUBLE AS value FROM merged WHERE missing <= 22 AND zone IS NOT NULL
    UNION ALL SELECT zone, 'offices' AS feature, offices::DOUBLE AS value FROM merged WHERE missing <= 22 AND zone IS NOT NULL
    UNION ALL SELECT zone, 'malls' AS feature, malls::DOUBLE AS value FROM merged WHERE missing <= 22 AND zone IS NOT NULL
    UNION ALL SELECT zone, 'hospitals' AS feature, hospitals::DOUBLE AS value FROM merged WHERE missing <= 22 AND zone IS NOT NULL
    UNION ALL SELECT zone, 'parking_lots' AS feature, parking_lots::DOUBLE AS value FROM merged WHERE missing <= 22 AND zone IS NOT NULL
    UNION ALL SELECT zone, 'tourist_spots' AS feature, tourist_spots::DOUBLE AS value FROM merged WHERE missing <= 22 AND zone IS NOT NULL
    UNION ALL SELECT zone, 'existing_cafes' AS feature, existing_cafes::DOUBLE AS value FROM merged WHERE missing <= 22 AND zone IS NOT NULL
    UNION ALL SELECT zone, 'existing_restaurants' AS feature, existing_restaurants::DOUBLE AS value FROM merged WHERE missing <= 22 AND zone IS NOT NULL
    UNION ALL SELECT zone, 'existing_gyms' AS feature, existing_gyms::DOUBLE AS value FROM merged WHERE missing <= 22 AND zone IS NOT NULL
    UNION ALL SELECT zone, 'restaurant_count' AS feature, restaurant_count::DOUBLE AS value FROM merged WHERE missing <= 22 AND zone IS NOT NULL
    UNION ALL SELECT zone, 'restaurant_rating' AS feature, restaurant_rating::DOUBLE AS value FROM merged WHERE missing <= 22 AND zone IS NOT NULL
    UNION ALL SELECT zone, 'restaurant_viability' AS feature, restaurant_viability::DOUBLE AS value FROM merged WHERE missing <= 22 AND zone IS NOT NULL
    UNION ALL SELECT zone, 'restaurant_viability_norm' AS feature, restaurant_viability_norm::DOUBLE AS value FROM merged WHERE missing <= 22 AND zone IS NOT NULL
    UNION ALL SELECT zone, 'cafe_count' AS feature, cafe_count::DOUBLE AS value FROM merged WHERE missing <= 22 AND zone IS NOT NULL
    UNION ALL SELECT zone, 'cafe_rating' AS feature, cafe_rating::DOUBLE AS value FROM merged WHERE missing <= 22 AND zone IS NOT NULL
    UNION ALL SELECT zone, 'cafe_viability' AS feature, cafe_viability::DOUBLE AS value FROM merged WHERE missing <= 22 AND zone IS NOT NULL
    UNION ALL SELECT zone, 'cafe_viability_norm' AS feature, cafe_viability_norm::DOUBLE AS value FROM merged WHERE missing <= 22 AND zone IS NOT NULL
    UNION ALL SELECT zone, 'gym_count' AS feature, gym_count::DOUBLE AS value FROM merged WHERE missing <= 22 AND zone IS NOT NULL
    UNION ALL SELECT zone, 'gym_rating' AS feature, gym_rating::DOUBLE AS value FROM merged WHERE missing <= 22 AND zone IS NOT NULL
    UNION ALL SELECT zone, 'gym_viability' AS feature, gym_viability::DOUBLE AS value FROM merged WHERE missing <= 22 AND zone IS NOT NULL
    UNION ALL SELECT zone, 'gym_viability_norm' AS feature, gym_viability_norm::DOUBLE AS value FROM merged WHERE missing <= 22 AND zone IS NOT NULL
    UNION ALL SELECT zone, 'pharmacy_count' AS feature, pharmacy_count::DOUBLE AS value FROM merged WHERE missing <= 22 AND zone IS NOT NULL
    UNION ALL SELECT zone, 'pharmacy_rating' AS feature, pharmacy_rating::DOUBLE AS value FROM merged WHERE missing <= 22 AND zone IS NOT NULL
    UNION ALL SELECT zone, 'pharmacy_viability' AS feature, pharmacy_viability::DOUBLE AS value FROM merged WHERE missing <= 22 AND zone IS NOT NULL
    UNION ALL SELECT zone, 'pharmacy_viability_norm' AS feature, pharmacy_viability_norm::DOUBLE AS value FROM merged WHERE missing <= 22 AND zone IS NOT NULL
    UNION ALL SELECT zone, 'beauty_salon_count' AS feature, beauty_salon_count::DOUBLE AS value FROM merged WHERE missing <= 22 AND zone IS NOT NULL
    UNION ALL SELECT zone, 'beauty_salon_rating' AS feature, beauty_salon_rating::DOUBLE AS value FROM merged WHERE missing <= 22 AND zone IS NOT NULL
    UNION ALL SELECT zone, 'beauty_salon_viability' AS feature, beauty_salon_viability::DOUBLE AS value FROM merged WHERE missing <= 22 AND zone IS NOT NULL
    UNION ALL SELECT zone, 'beauty_salon_viability_norm' AS feature, beauty_salon_viability_norm::DOUBLE AS value FROM merged WHERE missing <= 22 AND zone IS NOT NULL
    UNION ALL SELECT zone, 'store_count' AS feature, store_count::DOUBLE AS value FROM merged WHERE missing <= 22 AND zone IS NOT NULL
    UNION ALL SELECT zone, 'store_rating' AS feature, store_rating::DOUBLE AS value FROM merged WHERE missing <= 22 AND zone IS NOT NULL
    UNION ALL SELECT zone, 'store_viability' AS feature, store_viability::DOUBLE AS value FROM merged WHERE missing <= 22 AND zone IS NOT NULL
    UNION ALL SELECT zone, 'store_viability_norm' AS feature, store_viability_norm::DOUBLE AS value FROM merged WHERE missing <= 22 AND zone IS NOT NULL
    UNION ALL SELECT zone, 'school_count' AS feature, school_count::DOUBLE AS value FROM merged WHERE missing <= 22 AND zone IS NOT NULL
    UNION ALL SELECT zone, 'school_rating' AS feature, school_rating::DOUBLE AS value FROM merged WHERE missing <= 22 AND zone IS NOT NULL
    UNION ALL SELECT zone, 'school_viability' AS feature, school_viability::DOUBLE AS value FROM merged WHERE missing <= 22 AND zone IS NOT NULL
    UNION ALL SELECT zone, 'school_viability_norm' AS feature, school_viability_norm::DOUBLE AS value FROM merged WHERE missing <= 22 AND zone IS NOT NULL
    UNION ALL SELECT zone, 'lodging_count' AS feature, lodging_count::DOUBLE AS value FROM merged WHERE missing <= 22 AND zone IS NOT NULL
    UNION ALL SELECT zone, 'lodging_rating' AS feature, lodging_rating::DOUBLE AS value FROM merged WHERE missing <= 22 AND zone IS NOT NULL
    UNION ALL SELECT zone, 'lodging_viability' AS feature, lodging_viability::DOUBLE AS value FROM merged WHERE missing <= 22 AND zone IS NOT NULL
    UNION ALL SELECT zone, 'lodging_viability_norm' AS feature, lodging_viability_norm::DOUBLE AS value FROM merged WHERE missing <= 22 AND zone IS NOT NULL
    UNION ALL SELECT zone, 'bar_count' AS feature, bar_count::DOUBLE AS value FROM merged WHERE missing <= 22 AND zone IS NOT NULL
    UNION ALL SELECT zone, 'bar_rating' AS feature, bar_rating::DOUBLE AS value FROM merged WHERE missing <= 22 AND zone IS NOT NULL
    UNION ALL SELECT zone, 'bar_viability' AS feature, bar_viability::DOUBLE AS value FROM merged WHERE missing <= 22 AND zone IS NOT NULL
    UNION ALL SELECT zone, 'bar_viability_norm' AS feature, bar_viability_norm::DOUBLE AS value FROM merged WHERE missing <= 22 AND zone IS NOT NULL
    UNION ALL SELECT zone, 'night_club_count' AS feature, night_club_count::DOUBLE AS value FROM merged WHERE missing <= 22 AND zone IS NOT NULL
    UNION ALL SELECT zone, 'night_club_rating' AS feature, night_club_rating::DOUBLE AS value FROM merged WHERE missing <= 22 AND zone IS NOT NULL
    UNION ALL SELECT zone, 'night_club_viability' AS feature, night_club_viability::DOUBLE AS value FROM merged WHERE missing <= 22 AND zone IS NOT NULL
    UNION ALL SELECT zone, 'night_club_viability_norm' AS feature, night_club_viability_norm::DOUBLE AS value FROM merged WHERE missing <= 22 AND zone IS NOT NULL
    UNION ALL SELECT zone, 'reckoner_rate' AS feature, reckoner_rate::DOUBLE AS value FROM merged WHERE missing <= 22 AND zone IS NOT NULL
    UNION ALL SELECT zone, 'est_rent_sqft' AS feature, est_rent_sqft::DOUBLE AS value FROM merged WHERE missing <= 22 AND zone IS NOT NULL
)
SELECT zone, feature, count(value)::BIGINT AS non_null, quantile_cont(value, 0.5) AS median
FROM long GROUP BY zone, feature
