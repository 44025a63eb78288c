-- One wide row per site with the supply columns in type and measure order.
SELECT site_id, restaurant_count, restaurant_rating, restaurant_viability, restaurant_viability_norm, cafe_count, cafe_rating, cafe_viability, cafe_viability_norm, gym_count, gym_rating, gym_viability, gym_viability_norm, pharmacy_count, pharmacy_rating, pharmacy_viability, pharmacy_viability_norm, beauty_salon_count, beauty_salon_rating, beauty_salon_viability, beauty_salon_viability_norm, store_count, store_rating, store_viability, store_viability_norm, school_count, school_rating, school_viability, school_viability_norm, lodging_count, lodging_rating, lodging_viability, lodging_viability_norm, bar_count, bar_rating, bar_viability, bar_viability_norm, night_club_count, night_club_rating, night_club_viability, night_club_viability_norm FROM supply_wide
