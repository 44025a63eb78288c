SELECT business_type, rank::INTEGER AS rank, site_id, name, est_revenue_lakhs, est_rent_cost_lakhs, est_roi_pct
FROM (SELECT *, row_number() OVER (PARTITION BY business_type ORDER BY est_roi_pct DESC, site_id) AS rank FROM enriched)
WHERE rank <= 10
