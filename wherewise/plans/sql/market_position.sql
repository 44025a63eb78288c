SELECT site_id, business_type, overall_footfall, saturation, market_tag,
       avg(overall_footfall) OVER (PARTITION BY business_type) AS mean_footfall,
       avg(saturation) OVER (PARTITION BY business_type) AS mean_saturation
FROM enriched
