SELECT site_id, rank::INTEGER AS rank, peer_id, peer_zone, round_even(d * 100.0, 0) / 100.0 + 0.0 AS distance
FROM peer_edges
