-- Rated-place supply per valid site and business type.
SELECT site_id, business_type, count, rating, viability, viability_norm FROM supply
