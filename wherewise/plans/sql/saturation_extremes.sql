WITH ranked AS (
    SELECT business_type, 'most' AS "end",
           row_number() OVER (PARTITION BY business_type ORDER BY saturation DESC, site_id) AS rank,
           site_id, name, saturation FROM enriched
    UNION ALL
    SELECT business_type, 'least' AS "end",
           row_number() OVER (PARTITION BY business_type ORDER BY saturation ASC, site_id) AS rank,
           site_id, name, saturation FROM enriched
)
SELECT business_type, "end", rank::INTEGER AS rank, site_id, name, saturation FROM ranked WHERE rank <= 3
