WITH parts AS (
    SELECT site_id, d.daypart, d.pos,
           CASE d.daypart WHEN 'morning' THEN morning_footfall WHEN 'office_hr' THEN office_hr_footfall
                          WHEN 'evening' THEN evening_footfall ELSE weekend_footfall END AS score
    FROM features CROSS JOIN (VALUES ('morning', 0), ('office_hr', 1), ('evening', 2), ('weekend', 3)) d(daypart, pos)
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY score DESC, pos) AS r FROM parts)
SELECT a.site_id, a.daypart AS peak, a.score AS peak_score, b.daypart AS second, b.score AS second_score
FROM ranked a JOIN ranked b ON a.site_id = b.site_id AND a.r = 1 AND b.r = 2
