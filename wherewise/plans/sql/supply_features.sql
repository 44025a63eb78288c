-- Map-element supply per valid site and business type, with stand-in ratings.
WITH map_pairs AS (
    SELECT s.site_id, p.category AS business_type, count(*) AS cnt
    FROM valid_sites s JOIN classified p
      ON p.kind = 'business' AND p.element_type IN ('node', 'way')
     AND p.lat IS NOT NULL AND p.lng IS NOT NULL AND abs(p.lat - s.lat) <= 0.05
     AND 2 * 6371000.0 * asin(sqrt(least(1.0, pow(sin(radians(p.lat - s.lat) / 2), 2)
         + cos(radians(s.lat)) * cos(radians(p.lat)) * pow(sin(radians(p.lng - s.lng) / 2), 2)))) <= 800
    GROUP BY s.site_id, p.category
),
map_counts AS (
    SELECT s.site_id, t.business_type, coalesce(m.cnt, 0)::BIGINT AS count
    FROM valid_sites s CROSS JOIN business_types t
    LEFT JOIN map_pairs m ON m.site_id = s.site_id AND m.business_type = t.business_type
),
map_rated AS (
    SELECT site_id, business_type, count,
           CASE WHEN count >= 27 THEN 4.8
                ELSE [0.0, 3.5, 3.6, 3.6, 3.7, 3.8, 3.8, 3.9, 3.9, 4.0, 4.0, 4.0, 4.1, 4.2,
                      4.2, 4.2, 4.3, 4.3, 4.4, 4.5, 4.5, 4.5, 4.6, 4.7, 4.7, 4.8, 4.8][count + 1] END::DOUBLE AS rating
    FROM map_counts
),
map_v AS (
    SELECT *, round_even((CASE WHEN count > 0 THEN count * rating * ln(count + 1.0) ELSE 0.0 END) * 100.0, 0) / 100.0 + 0.0 AS viability
    FROM map_rated
)
SELECT v.site_id, v.business_type, v.count, v.rating, v.viability,
       coalesce(round_even(CASE WHEN m.top <> 0 THEN 100.0 * v.viability / m.top END * 10.0, 0) / 10.0 + 0.0, 0.0) AS viability_norm
FROM map_v v JOIN (SELECT business_type, max(viability) AS top FROM map_v GROUP BY business_type) m USING (business_type)
