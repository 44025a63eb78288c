-- Rate, rent per square foot and tier per valid site.
SELECT site_id, name, reckoner_rate, est_rent_sqft, rent_tier FROM rent_features
