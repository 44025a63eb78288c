-- Live map elements at their newest version.
SELECT element_type, element_id, version, changeset, edited_at, lat, lng, tags FROM live_elements
