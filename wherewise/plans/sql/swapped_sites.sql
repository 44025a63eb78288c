-- Sites nearer to their zone's median position once latitude and longitude are exchanged.
WITH placed AS (
    SELECT DISTINCT site_id, name, ward, lat, lng, zone FROM localities
    WHERE lat IS NOT NULL AND lng IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lng) AND zone IS NOT NULL
),
centres AS (
    SELECT zone, median(lat) AS mid_lat, median(lng) AS mid_lng FROM placed GROUP BY zone HAVING count(*) >= 3
),
offsets AS (
    SELECT site_id, name, zone, lat, lng, abs(lat - mid_lat) + abs(lng - mid_lng) AS "offset",
           abs(lng - mid_lat) + abs(lat - mid_lng) AS swapped_offset
    FROM placed JOIN centres USING (zone)
)
SELECT * FROM offsets WHERE swapped_offset < "offset"
