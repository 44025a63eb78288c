-- Six footfall scores per kept site.
SELECT site_id, overall_footfall, morning_footfall, afternoon_footfall, evening_footfall,
       office_hr_footfall, weekend_footfall
FROM features
