-- Nulls per merged feature after the joins, and what filling leaves (only an all-null column).
WITH per AS (
    SELECT 'railway_stations' AS feature, 0 AS pos, count(*) FILTER (WHERE m.railway_stations IS NULL) AS nj, count(*) FILTER (WHERE NOT m._sparse) AS kept, count(m.railway_stations) FILTER (WHERE NOT m._sparse) AS kept_vals, count(*) AS n FROM (SELECT *, missing > 22 AS _sparse FROM merged) m
    UNION ALL SELECT 'metro_stations' AS feature, 1 AS pos, count(*) FILTER (WHERE m.metro_stations IS NULL) AS nj, count(*) FILTER (WHERE NOT m._sparse) AS kept, count(m.metro_stations) FILTER (WHERE NOT m._sparse) AS kept_vals, count(*) AS n FROM (SELECT *, missing > 22 AS _sparse FROM merged) m
    UNION ALL SELECT 'bus_stops' AS feature, 2 AS pos, count(*) FILTER (WHERE m.bus_stops IS NULL) AS nj, count(*) FILTER (WHERE NOT m._sparse) AS kept, count(m.bus_stops) FILTER (WHERE NOT m._sparse) AS kept_vals, count(*) AS n FROM (SELECT *, missing > 22 AS _sparse FROM merged) m
    UNION ALL SELECT 'colleges' AS feature, 3 AS pos, count(*) FILTER (WHERE m.colleges IS NULL) AS nj, count(*) FILTER (WHERE NOT m._sparse) AS kept, count(m.colleges) FILTER (WHERE NOT m._sparse) AS kept_vals, count(*) AS n FROM (SELECT *, missing > 22 AS _sparse FROM merged) m
    UNION ALL SELECT 'schools' AS feature, 4 AS pos, count(*) FILTER (WHERE m.schools IS NULL) AS nj, count(*) FILTER (WHERE NOT m._sparse) AS kept, count(m.schools) FILTER (WHERE NOT m._sparse) AS kept_vals, count(*) AS n FROM (SELECT *, missing > 22 AS _sparse FROM merged) m
    UNION ALL SELECT 'offices' AS feature, 5 AS pos, count(*) FILTER (WHERE m.offices IS NULL) AS nj, count(*) FILTER (WHERE NOT m._sparse) AS kept, count(m.offices) FILTER (WHERE NOT m._sparse) AS kept_vals, count(*) AS n FROM (SELECT *, missing > 22 AS _sparse FROM merged) m
    UNION ALL SELECT 'malls' AS feature, 6 AS pos, count(*) FILTER (WHERE m.malls IS NULL) AS nj, count(*) FILTER (WHERE NOT m._sparse) AS kept, count(m.malls) FILTER (WHERE NOT m._sparse) AS kept_vals, count(*) AS n FROM (SELECT *, missing > 22 AS _sparse FROM merged) m
    UNION ALL SELECT 'hospitals' AS feature, 7 AS pos, count(*) FILTER (WHERE m.hospitals IS NULL) AS nj, count(*) FILTER (WHERE NOT m._sparse) AS kept, count(m.hospitals) FILTER (WHERE NOT m._sparse) AS kept_vals, count(*) AS n FROM (SELECT *, missing > 22 AS _sparse FROM merged) m
    UNION ALL SELECT 'parking_lots' AS feature, 8 AS pos, count(*) FILTER (WHERE m.parking_lots IS NULL) AS nj, count(*) FILTER (WHERE NOT m._sparse) AS kept, count(m.parking_lots) FILTER (WHERE NOT m._sparse) AS kept_vals, count(*) AS n FROM (SELECT *, missing > 22 AS _sparse FROM merged) m
    UNION ALL SELECT 'tourist_spots' AS feature, 9 AS pos, count(*) FILTER (WHERE m.tourist_spots IS NULL) AS nj, count(*) FILTER (WHERE NOT m._sparse) AS kept, count(m.tourist_spots) FILTER (WHERE NOT m._sparse) AS kept_vals, count(*) AS n FROM (SELECT *, missing > 22 AS _sparse FROM merged) m
    UNION ALL SELECT 'existing_cafes' AS feature, 10 AS pos, count(*) FILTER (WHERE m.existing_cafes IS NULL) AS nj, count(*) FILTER (WHERE NOT m._sparse) AS kept, count(m.existing_cafes) FILTER (WHERE NOT m._sparse) AS kept_vals, count(*) AS n FROM (SELECT *, missing > 22 AS _sparse FROM merged) m
    UNION ALL SELECT 'existing_restaurants' AS feature, 11 AS pos, count(*) FILTER (WHERE m.existing_restaurants IS NULL) AS nj, count(*) FILTER (WHERE NOT m._sparse) AS kept, count(m.existing_restaurants) FILTER (WHERE NOT m._sparse) AS kept_vals, count(*) AS n FROM (SELECT *, missing > 22 AS _sparse FROM merged) m
    UNION ALL SELECT 'existing_gyms' AS feature, 12 AS pos, count(*) FILTER (WHERE m.existing_gyms IS NULL) AS nj, count(*) FILTER (WHERE NOT m._sparse) AS kept, count(m.existing_gyms) FILTER (WHERE NOT m._sparse) AS kept_vals, count(*) AS n FROM (SELECT *, missing > 22 AS _sparse FROM merged) m
    UNION ALL SELECT 'restaurant_count' AS feature, 13 AS pos, count(*) FILTER (WHERE m.restaurant_count IS NULL) AS nj, count(*) FILTER (WHERE NOT m._sparse) AS kept, count(m.restaurant_count) FILTER (WHERE NOT m._sparse) AS kept_vals, count(*) AS n FROM (SELECT *, missing > 22 AS _sparse FROM merged) m
    UNION ALL SELECT 'restaurant_rating' AS feature, 14 AS pos, count(*) FILTER (WHERE m.restaurant_rating IS NULL) AS nj, count(*) FILTER (WHERE NOT m._sparse) AS kept, count(m.restaurant_rating) FILTER (WHERE NOT m._sparse) AS kept_vals, count(*) AS n FROM (SELECT *, missing > 22 AS _sparse FROM merged) m
    UNION ALL SELECT 'restaurant_viability' AS feature, 15 AS pos, count(*) FILTER (WHERE m.restaurant_viability IS NULL) AS nj, count(*) FILTER (WHERE NOT m._sparse) AS kept, count(m.restaurant_viability) FILTER (WHERE NOT m._sparse) AS kept_vals, count(*) AS n FROM (SELECT *, missing > 22 AS _sparse FROM merged) m
    UNION ALL SELECT 'restaurant_viability_norm' AS feature, 16 AS pos, count(*) FILTER (WHERE m.restaurant_viability_norm IS NULL) AS nj, count(*) FILTER (WHERE NOT m._sparse) AS kept, count(m.restaurant_viability_norm) FILTER (WHERE NOT m._sparse) AS kept_vals, count(*) AS n FROM (SELECT *, missing > 22 AS _sparse FROM merged) m
    UNION ALL SELECT 'cafe_count' AS feature, 17 AS pos, count(*) FILTER (WHERE m.cafe_count IS NULL) AS nj, count(*) FILTER (WHERE NOT m._sparse) AS kept, count(m.cafe_count) FILTER (WHERE NOT m._sparse) AS kept_vals, count(*) AS n FROM (SELECT *, missing > 22 AS _sparse FROM merged) m
    UNION ALL SELECT 'cafe_rating' AS feature, 18 AS pos, count(*) FILTER (WHERE m.cafe_rating IS NULL) AS nj, count(*) FILTER (WHERE NOT m._sparse) AS kept, count(m.cafe_rating) FILTER (WHERE NOT m._sparse) AS kept_vals, count(*) AS n FROM (SELECT *, missing > 22 AS _sparse FROM merged) m
    UNION ALL SELECT 'cafe_viability' AS feature, 19 AS pos, count(*) FILTER (WHERE m.cafe_viability IS NULL) AS nj, count(*) FILTER (WHERE NOT m._sparse) AS kept, count(m.cafe_viability) FILTER (WHERE NOT m._sparse) AS kept_vals, count(*) AS n FROM (SELECT *, missing > 22 AS _sparse FROM merged) m
    UNION ALL SELECT 'cafe_viability_norm' AS feature, 20 AS pos, count(*) FILTER (WHERE m.cafe_viability_norm IS NULL) AS nj, count(*) FILTER (WHERE NOT m._sparse) AS kept, count(m.cafe_viability_norm) FILTER (WHERE NOT m._sparse) AS kept_vals, count(*) AS n FROM (SELECT *, missing > 22 AS _sparse FROM merged) m
    UNION ALL SELECT 'gym_count' AS feature, 21 AS pos, count(*) FILTER (WHERE m.gym_count IS NULL) AS nj, count(*) FILTER (WHERE NOT m._sparse) AS kept, count(m.gym_count) FILTER (WHERE NOT m._sparse) AS kept_vals, count(*) AS n FROM (SELECT *, missing > 22 AS _sparse FROM merged) m
    UNION ALL SELECT 'gym_rating' AS feature, 22 AS pos, count(*) FILTER (WHERE m.gym_rating IS NULL) AS nj, count(*) FILTER (WHERE NOT m._sparse) AS kept, count(m.gym_rating) FILTER (WHERE NOT m._sparse) AS kept_vals, count(*) AS n FROM (SELECT *, missing > 22 AS _sparse FROM merged) m
    UNION ALL SELECT 'gym_viability' AS feature, 23 AS pos, count(*) FILTER (WHERE m.gym_viability IS NULL) AS nj, count(*) FILTER (WHERE NOT m._sparse) AS kept, count(m.gym_viability) FILTER (WHERE NOT m._sparse) AS kept_vals, count(*) AS n FROM (SELECT *, missing > 22 AS _sparse FROM merged) m
    UNION ALL SELECT 'gym_viability_norm' AS feature, 24 AS pos, count(*) FILTER (WHERE m.gym_viability_norm IS NULL) AS nj, count(*) FILTER (WHERE NOT m._sparse) AS kept, count(m.gym_viability_norm) FILTER (WHERE NOT m._sparse) AS kept_vals, count(*) AS n FROM (SELECT *, missing > 22 AS _sparse FROM merged) m
    UNION ALL SELECT 'pharmacy_count' AS feature, 25 AS pos, count(*) FILTER (WHERE m.pharmacy_count IS NULL) AS nj, count(*) FILTER (WHERE NOT m._sparse) AS kept, count(m.pharmacy_count) FILTER (WHERE NOT m._sparse) AS kept_vals, count(*) AS n FROM (SELECT *, missing > 22 AS _sparse FROM merged) m
    UNION ALL SELECT 'pharmacy_rating' AS feature, 26 AS pos, count(*) FILTER (WHERE m.pharmacy_rating IS NULL) AS nj, count(*) FILTER (WHERE NOT m._sparse) AS kept, count(m.pharmacy_rating) FILTER (WHERE NOT m._sparse) AS kept_vals, count(*) AS n FROM (SELECT *, missing > 22 AS _sparse FROM merged) m
    UNION ALL SELECT 'pharmacy_viability' AS feature, 27 AS pos, count(*) FILTER (WHERE m.pharmacy_viability IS NULL) AS nj, count(*) FILTER (WHERE NOT m._sparse) AS kept, count(m.pharmacy_viability) FILTER (WHERE NOT m._sparse) AS kept_vals, count(*) AS n FROM (SELECT *, missing > 22 AS _sparse FROM merged) m
    UNION ALL SELECT 'pharmacy_viability_norm' AS feature, 28 AS pos, count(*) FILTER (WHERE m.pharmacy_viability_norm IS NULL) AS nj, count(*) FILTER (WHERE NOT m._sparse) AS kept, count(m.pharmacy_viability_norm) FILTER (WHERE NOT m._sparse) AS kept_vals, count(*) AS n FROM (SELECT *, missing > 22 AS _sparse FROM merged) m
    UNION ALL SELECT 'beauty_salon_count' AS feature, 29 AS pos, count(*) FILTER (WHERE m.beauty_salon_count IS NULL) AS nj, count(*) FILTER (WHERE NOT m._sparse) AS kept, count(m.beauty_salon_count) FILTER (WHERE NOT m._sparse) AS kept_vals, count(*) AS n FROM (SELECT *, missing > 22 AS _sparse FROM merged) m
    UNION ALL SELECT 'beauty_salon_rating' AS feature, 30 AS pos, count(*) FILTER (WHERE m.beauty_salon_rating IS NULL) AS nj, count(*) FILTER (WHERE NOT m._sparse) AS kept, count(m.beauty_salon_rating) FILTER (WHERE NOT m._sparse) AS kept_vals, count(*) AS n FROM (SELECT *, missing > 22 AS _sparse FROM merged) m
    UNION ALL SELECT 'beauty_salon_viability' AS feature, 31 AS pos, count(*) FILTER (WHERE m.beauty_salon_viability IS NULL) AS nj, count(*) FILTER (WHERE NOT m._sparse) AS kept, count(m.beauty_salon_viability) FILTER (WHERE NOT m._sparse) AS kept_vals, count(*) AS n FROM (SELECT *, missing > 22 AS _sparse FROM merged) m
    UNION ALL SELECT 'beauty_salon_viability_norm' AS feature, 32 AS pos, count(*) FILTER (WHERE m.beauty_salon_viability_norm IS NULL) AS nj, count(*) FILTER (WHERE NOT m._sparse) AS kept, count(m.beauty_salon_viability_norm) FILTER (WHERE NOT m._sparse) AS kept_vals, count(*) AS n FROM (SELECT *, missing > 22 AS _sparse FROM merged) m
    UNION ALL SELECT 'store_count' AS feature, 33 AS pos, count(*) FILTER (WHERE m.store_count IS NULL) AS nj, count(*) FILTER (WHERE NOT m._sparse) AS kept, count(m.store_count) FILTER (WHERE NOT m._sparse) AS kept_vals, count(*) AS n FROM (SELECT *, missing > 22 AS _sparse FROM merged) m
    UNION ALL SELECT 'store_rating' AS feature, 34 AS pos, count(*) FILTER (WHERE m.store_rating IS NULL) AS nj, count(*) FILTER (WHERE NOT m._sparse) AS kept, count(m.store_rating) FILTER (WHERE NOT m._sparse) AS kept_vals, count(*) AS n FROM (SELECT *, missing > 22 AS _sparse FROM merged) m
    UNION ALL SELECT 'store_viability' AS feature, 35 AS pos, count(*) FILTER (WHERE m.store_viability IS NULL) AS nj, count(*) FILTER (WHERE NOT m._sparse) AS kept, count(m.store_viability) FILTER (WHERE NOT m._sparse) AS kept_vals, count(*) AS n FROM (SELECT *, missing > 22 AS _sparse FROM merged) m
    UNION ALL SELECT 'store_viability_norm' AS feature, 36 AS pos, count(*) FILTER (WHERE m.store_viability_norm IS NULL) AS nj, count(*) FILTER (WHERE NOT m._sparse) AS kept, count(m.store_viability_norm) FILTER (WHERE NOT m._sparse) AS kept_vals, count(*) AS n FROM (SELECT *, missing > 22 AS _sparse FROM merged) m
    UNION ALL SELECT 'school_count' AS feature, 37 AS pos, count(*) FILTER (WHERE m.school_count IS NULL) AS nj, count(*) FILTER (WHERE NOT m._sparse) AS kept, count(m.school_count) FILTER (WHERE NOT m._sparse) AS kept_vals, count(*) AS n FROM (SELECT *, missing > 22 AS _sparse FROM merged) m
    UNION ALL SELECT 'school_rating' AS feature, 38 AS pos, count(*) FILTER (WHERE m.school_rating IS NULL) AS nj, count(*) FILTER (WHERE NOT m._sparse) AS kept, count(m.school_rating) FILTER (WHERE NOT m._sparse) AS kept_vals, count(*) AS n FROM (SELECT *, missing > 22 AS _sparse FROM merged) m
    UNION ALL SELECT 'school_viability' AS feature, 39 AS pos, count(*) FILTER (WHERE m.school_viability IS NULL) AS nj, count(*) FILTER (WHERE NOT m._sparse) AS kept, count(m.school_viability) FILTER (WHERE NOT m._sparse) AS kept_vals, count(*) AS n FROM (SELECT *, missing > 22 AS _sparse FROM merged) m
    UNION ALL SELECT 'school_viability_norm' AS feature, 40 AS pos, count(*) FILTER (WHERE m.school_viability_norm IS NULL) AS nj, count(*) FILTER (WHERE NOT m._sparse) AS kept, count(m.school_viability_norm) FILTER (WHERE NOT m._sparse) AS kept_vals, count(*) AS n FROM (SELECT *, missing > 22 AS _sparse FROM merged) m
    UNION ALL SELECT 'lodging_count' AS feature, 41 AS pos, count(*) FILTER (WHERE m.lodging_count IS NULL) AS nj, count(*) FILTER (WHERE NOT m._sparse) AS kept, count(m.lodging_count) FILTER (WHERE NOT m._sparse) AS kept_vals, count(*) AS n FROM (SELECT *, missing > 22 AS _sparse FROM merged) m
    UNION ALL SELECT 'lodging_rating' AS feature, 42 AS pos, count(*) FILTER (WHERE m.lodging_rating IS NULL) AS nj, count(*) FILTER (WHERE NOT m._sparse) AS kept, count(m.lodging_rating) FILTER (WHERE NOT m._sparse) AS kept_vals, count(*) AS n FROM (SELECT *, missing > 22 AS _sparse FROM merged) m
    UNION ALL SELECT 'lodging_viability' AS feature, 43 AS pos, count(*) FILTER (WHERE m.lodging_viability IS NULL) AS nj, count(*) FILTER (WHERE NOT m._sparse) AS kept, count(m.lodging_viability) FILTER (WHERE NOT m._sparse) AS kept_vals, count(*) AS n FROM (SELECT *, missing > 22 AS _sparse FROM merged) m
    UNION ALL SELECT 'lodging_viability_norm' AS feature, 44 AS pos, count(*) FILTER (WHERE m.lodging_viability_norm IS NULL) AS nj, count(*) FILTER (WHERE NOT m._sparse) AS kept, count(m.lodging_viability_norm) FILTER (WHERE NOT m._sparse) AS kept_vals, count(*) AS n FROM (SELECT *, missing > 22 AS _sparse FROM merged) m
    UNION ALL SELECT 'bar_count' AS feature, 45 AS pos, count(*) FILTER (WHERE m.bar_count IS NULL) AS nj, count(*) FILTER (WHERE NOT m._sparse) AS kept, count(m.bar_count) FILTER (WHERE NOT m._sparse) AS kept_vals, count(*) AS n FROM (SELECT *, missing > 22 AS _sparse FROM merged) m
    UNION ALL SELECT 'bar_rating' AS feature, 46 AS pos, count(*) FILTER (WHERE m.bar_rating IS NULL) AS nj, count(*) FILTER (WHERE NOT m._sparse) AS kept, count(m.bar_rating) FILTER (WHERE NOT m._sparse) AS kept_vals, count(*) AS n FROM (SELECT *, missing > 22 AS _sparse FROM merged) m
    UNION ALL SELECT 'bar_viability' AS feature, 47 AS pos, count(*) FILTER (WHERE m.bar_viability IS NULL) AS nj, count(*) FILTER (WHERE NOT m._sparse) AS kept, count(m.bar_viability) FILTER (WHERE NOT m._sparse) AS kept_vals, count(*) AS n FROM (SELECT *, missing > 22 AS _sparse FROM merged) m
    UNION ALL SELECT 'bar_viability_norm' AS feature, 48 AS pos, count(*) FILTER (WHERE m.bar_viability_norm IS NULL) AS nj, count(*) FILTER (WHERE NOT m._sparse) AS kept, count(m.bar_viability_norm) FILTER (WHERE NOT m._sparse) AS kept_vals, count(*) AS n FROM (SELECT *, missing > 22 AS _sparse FROM merged) m
    UNION ALL SELECT 'night_club_count' AS feature, 49 AS pos, count(*) FILTER (WHERE m.night_club_count IS NULL) AS nj, count(*) FILTER (WHERE NOT m._sparse) AS kept, count(m.night_club_count) FILTER (WHERE NOT m._sparse) AS kept_vals, count(*) AS n FROM (SELECT *, missing > 22 AS _sparse FROM merged) m
    UNION ALL SELECT 'night_club_rating' AS feature, 50 AS pos, count(*) FILTER (WHERE m.night_club_rating IS NULL) AS nj, count(*) FILTER (WHERE NOT m._sparse) AS kept, count(m.night_club_rating) FILTER (WHERE NOT m._sparse) AS kept_vals, count(*) AS n FROM (SELECT *, missing > 22 AS _sparse FROM merged) m
    UNION ALL SELECT 'night_club_viability' AS feature, 51 AS pos, count(*) FILTER (WHERE m.night_club_viability IS NULL) AS nj, count(*) FILTER (WHERE NOT m._sparse) AS kept, count(m.night_club_viability) FILTER (WHERE NOT m._sparse) AS kept_vals, count(*) AS n FROM (SELECT *, missing > 22 AS _sparse FROM merged) m
    UNION ALL SELECT 'night_club_viability_norm' AS feature, 52 AS pos, count(*) FILTER (WHERE m.night_club_viability_norm IS NULL) AS nj, count(*) FILTER (WHERE NOT m._sparse) AS kept, count(m.night_club_viability_norm) FILTER (WHERE NOT m._sparse) AS kept_vals, count(*) AS n FROM (SELECT *, missing > 22 AS _sparse FROM merged) m
    UNION ALL SELECT 'reckoner_rate' AS feature, 53 AS pos, count(*) FILTER (WHERE m.reckoner_rate IS NULL) AS nj, count(*) FILTER (WHERE NOT m._sparse) AS kept, count(m.reckoner_rate) FILTER (WHERE NOT m._sparse) AS kept_vals, count(*) AS n FROM (SELECT *, missing > 22 AS _sparse FROM merged) m
    UNION ALL SELECT 'est_rent_sqft' AS feature, 54 AS pos, count(*) FILTER (WHERE m.est_rent_sqft IS NULL) AS nj, count(*) FILTER (WHERE NOT m._sparse) AS kept, count(m.est_rent_sqft) FILTER (WHERE NOT m._sparse) AS kept_vals, count(*) AS n FROM (SELECT *, missing > 22 AS _sparse FROM merged) m
)
SELECT feature, n::BIGINT AS sites_joined, kept::BIGINT AS sites_kept, nj::BIGINT AS nulls_joined,
       (CASE WHEN kept_vals = 0 THEN kept ELSE 0 END)::BIGINT AS nulls_filled
FROM per
