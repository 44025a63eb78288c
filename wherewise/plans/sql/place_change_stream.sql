-- The maintained places equal the snapshot of all fetches.
SELECT place_id, name, types, lat, lng, rating, user_ratings_total, business_status, fetched_at
FROM current_places
