-- Training-mean baseline per business type and fold: prediction, MAE (2 dp), R^2 (3 dp), fold size.
WITH RECURSIVE sizes AS (
    SELECT zone, count(*) AS n,
           row_number() OVER (ORDER BY count(*) DESC, zone DESC NULLS LAST) AS i
    FROM features GROUP BY zone
),
greedy(i, loads, zone, fold) AS (
    SELECT 0::BIGINT, [0, 0, 0, 0, 0]::BIGINT[], NULL::VARCHAR, NULL::INTEGER
    UNION ALL
    SELECT s.i, list_transform(g.loads, lambda x, j: CASE WHEN j = list_position(g.loads, list_min(g.loads))
                                                        THEN x + s.n ELSE x END),
           s.zone, list_position(g.loads, list_min(g.loads))::INTEGER
    FROM greedy g JOIN sizes s ON s.i = g.i + 1
),
folds AS (
    SELECT f.site_id, g.fold FROM features f JOIN greedy g ON g.i > 0 AND g.zone IS NOT DISTINCT FROM f.zone
),
ys AS (
    SELECT site_id, 'restaurant' AS business_type, coalesce(restaurant_viability_norm, 0.0)::DOUBLE AS y FROM features
    UNION ALL SELECT site_id, 'cafe' AS business_type, coalesce(cafe_viability_norm, 0.0)::DOUBLE AS y FROM features
    UNION ALL SELECT site_id, 'gym' AS business_type, coalesce(gym_viability_norm, 0.0)::DOUBLE AS y FROM features
    UNION ALL SELECT site_id, 'pharmacy' AS business_type, coalesce(pharmacy_viability_norm, 0.0)::DOUBLE AS y FROM features
    UNION ALL SELECT site_id, 'beauty_salon' AS business_type, coalesce(beauty_salon_viability_norm, 0.0)::DOUBLE AS y FROM features
    UNION ALL SELECT site_id, 'store' AS business_type, coalesce(store_viability_norm, 0.0)::DOUBLE AS y FROM features
    UNION ALL SELECT site_id, 'school' AS business_type, coalesce(school_viability_norm, 0.0)::DOUBLE AS y FROM features
    UNION ALL SELECT site_id, 'lodging' AS business_type, coalesce(lodging_viability_norm, 0.0)::DOUBLE AS y FROM features
    UNION ALL SELECT site_id, 'bar' AS business_type, coalesce(bar_viability_norm, 0.0)::DOUBLE AS y FROM features
    UNION ALL SELECT site_id, 'night_club' AS business_type, coalesce(night_club_viability_norm, 0.0)::DOUBLE AS y FROM features
),
rows AS (SELECT y.business_type, d.fold, y.y FROM ys y JOIN folds d USING (site_id)),
per AS (SELECT business_type, fold, sum(y) AS s, count(*) AS c FROM rows GROUP BY business_type, fold),
tot AS (SELECT business_type, sum(s) AS ts, sum(c) AS tc FROM per GROUP BY business_type),
pred AS (SELECT p.business_type, p.fold, (t.ts - p.s) / (t.tc - p.c) AS prediction FROM per p JOIN tot t USING (business_type)),
m AS (
    SELECT r.business_type, r.fold, p.prediction, avg(abs(p.prediction - r.y)) AS mae,
           sum(pow(p.prediction - r.y, 2)) AS sse, var_pop(r.y) * count(*) AS sst, count(*) AS n_test
    FROM rows r JOIN pred p USING (business_type, fold)
    GROUP BY r.business_type, r.fold, p.prediction
)
SELECT business_type, fold::INTEGER AS fold, prediction, round_even(mae * 100.0, 0) / 100.0 + 0.0 AS mae,
       round_even((CASE WHEN n_test <= 1 OR sst <= 0 THEN 0.0 ELSE 1.0 - sse / sst END) * 1000.0, 0) / 1000.0 + 0.0 AS r2,
       n_test::BIGINT AS n_test
FROM m
