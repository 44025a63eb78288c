-- Two sites of each request side by side per metric; lower rent wins, higher elsewhere.
WITH long AS (SELECT site_id, 'overall_footfall' AS metric, coalesce(overall_footfall::DOUBLE, 0.0) AS value FROM features UNION ALL SELECT site_id, 'est_rent_sqft' AS metric, coalesce(est_rent_sqft::DOUBLE, 0.0) AS value FROM features UNION ALL SELECT site_id, 'offices' AS metric, coalesce(offices::DOUBLE, 0.0) AS value FROM features UNION ALL SELECT site_id, 'malls' AS metric, coalesce(malls::DOUBLE, 0.0) AS value FROM features UNION ALL SELECT site_id, 'colleges' AS metric, coalesce(colleges::DOUBLE, 0.0) AS value FROM features)
SELECT p.pair_id, a.metric, a.value AS value_a, b.value AS value_b,
       CASE WHEN a.metric = 'est_rent_sqft' THEN
                 CASE WHEN a.value < b.value THEN 'a' WHEN b.value < a.value THEN 'b' END
            ELSE CASE WHEN a.value > b.value THEN 'a' WHEN b.value > a.value THEN 'b' END END AS winner
FROM site_pairs p JOIN long a ON a.site_id = p.site_a JOIN long b ON b.site_id = p.site_b AND b.metric = a.metric
