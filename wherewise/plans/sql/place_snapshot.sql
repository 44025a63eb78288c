-- Current listing per rated place.
SELECT place_id, name, types, lat, lng, rating, user_ratings_total, business_status, fetched_at
FROM current_places
