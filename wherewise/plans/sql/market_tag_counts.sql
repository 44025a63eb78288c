SELECT business_type, market_tag, count(*)::BIGINT AS sites FROM enriched GROUP BY business_type, market_tag
