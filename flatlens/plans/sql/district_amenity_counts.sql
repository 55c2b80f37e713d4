WITH objects AS (
    SELECT DISTINCT district, element_type, element_id, amenity_group FROM amenity_tags
)
SELECT
    district,
    count(*) FILTER (amenity_group = 'school_count') AS school_count,
    count(*) FILTER (amenity_group = 'hospital_count') AS hospital_count,
    count(*) FILTER (amenity_group = 'supermarket_count') AS supermarket_count,
    count(*) FILTER (amenity_group = 'park_count') AS park_count,
    count(*) FILTER (amenity_group = 'bus_stops_count') AS bus_stops_count,
    (
        1 + 0.3 * school_count + 0.5 * hospital_count + 0.2 * supermarket_count
        + 0.4 * park_count + 0.1 * bus_stops_count
    )::DOUBLE AS amenity_score
FROM (SELECT DISTINCT district FROM map_elements)
LEFT JOIN objects USING (district)
GROUP BY district
