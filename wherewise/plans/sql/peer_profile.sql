SELECT e.site_id, e.rank::INTEGER AS rank, e.peer_id, f.name AS peer_name, f.zone AS peer_zone,
       coalesce(f.overall_footfall, 0.0) AS peer_overall_footfall, coalesce(f.est_rent_sqft, 0.0) AS peer_est_rent_sqft,
       round_even(e.d * 100.0, 0) / 100.0 + 0.0 AS distance
FROM peer_edges e LEFT JOIN features f ON f.site_id = e.peer_id
