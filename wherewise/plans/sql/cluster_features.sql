WITH tops AS (SELECT max(offices) AS o, max(colleges) AS c, max(est_rent_sqft) AS r FROM features)
SELECT f.site_id, coalesce(f.overall_footfall, 0.0) AS overall_footfall,
       coalesce(f.office_hr_footfall, 0.0) AS office_hr_footfall, coalesce(f.weekend_footfall, 0.0) AS weekend_footfall,
       CASE WHEN t.o IS NULL OR t.o = 0 THEN 0.0 ELSE coalesce(f.offices / t.o * 100.0, 0.0) END AS norm_offices,
       CASE WHEN t.c IS NULL OR t.c = 0 THEN 0.0 ELSE coalesce(f.colleges / t.c * 100.0, 0.0) END AS norm_colleges,
       CASE WHEN t.r IS NULL OR t.r = 0 THEN 0.0 ELSE coalesce(f.est_rent_sqft / t.r * 100.0, 0.0) END AS norm_rent
FROM features f CROSS JOIN tops t
