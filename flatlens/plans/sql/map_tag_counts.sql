SELECT
    district, tag_key, tag_value, amenity_group,
    count(DISTINCT (element_type, element_id)) AS element_count
FROM amenity_tags
GROUP BY ALL
