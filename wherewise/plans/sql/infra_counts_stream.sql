-- The maintained counts equal the batch radius counts over the whole log.
SELECT * FROM infrastructure
