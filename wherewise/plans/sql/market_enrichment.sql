-- Saturation, unit economics and market tag per kept site and business type.
SELECT site_id, business_type, saturation, footfall_multiplier, est_revenue_lakhs, est_rent_cost_lakhs,
       est_roi_pct, market_tag
FROM enriched
