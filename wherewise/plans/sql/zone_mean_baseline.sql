-- Leave-one-out errors of the zone mean and of the overall mean.
WITH sums AS (
    SELECT business_type, zone, viability_norm AS y,
           sum(viability_norm) OVER (PARTITION BY business_type) AS s, count(*) OVER (PARTITION BY business_type) AS n,
           sum(viability_norm) OVER (PARTITION BY business_type, zone) AS zs, count(*) OVER (PARTITION BY business_type, zone) AS zn
    FROM market_long
),
predictions AS (
    SELECT business_type, y, (s - y) / (n - 1) AS everywhere, zone IS NULL OR zn = 1 AS alone,
           CASE WHEN zone IS NULL OR zn = 1 THEN (s - y) / (n - 1) ELSE (zs - y) / (zn - 1) END AS in_zone
    FROM sums WHERE n > 1
)
SELECT business_type, count(*) AS sites, count(*) FILTER (WHERE alone) AS fallback_sites,
       avg(abs(in_zone - y)) AS zone_mae, avg(abs(everywhere - y)) AS global_mae,
       avg(abs(in_zone - y)) < avg(abs(everywhere - y)) - 1e-9 AS beats_global
FROM predictions GROUP BY business_type
