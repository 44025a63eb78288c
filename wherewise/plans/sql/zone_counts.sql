-- Valid sites per zone.
SELECT zone, count(*)::BIGINT AS sites FROM valid_sites GROUP BY zone
