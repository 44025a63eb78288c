-- Five folds that never split a zone: largest zone first (ties: zone descending), into the lightest fold.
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
)
SELECT f.site_id, f.zone, g.fold
FROM features f JOIN greedy g ON g.i > 0 AND g.zone IS NOT DISTINCT FROM f.zone
