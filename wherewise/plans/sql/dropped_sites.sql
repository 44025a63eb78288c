-- Sites the merge drops: more than 22 of 55 features missing.
SELECT site_id, name, zone, missing, round_even(missing / 55.0 * 1000.0, 0) / 1000.0 + 0.0 AS missing_fraction
FROM merged WHERE missing > 22
