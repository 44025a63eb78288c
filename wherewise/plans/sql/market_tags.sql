SELECT site_id, business_type, viability_norm, saturation, market_tag FROM enriched
