-- Categories passed by each live element.
SELECT DISTINCT element_type, element_id, category, kind FROM classified
