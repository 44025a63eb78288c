-- The maintained live elements equal the snapshot of the whole change log.
SELECT element_type, element_id, version, changeset, edited_at, lat, lng, tags FROM live_elements
