-- Thirteen radius counts per valid site.
SELECT * FROM infrastructure
