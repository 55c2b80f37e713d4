SELECT district, element_type, element_id, tag.k AS tag_key, tag.v AS tag_value, amenity_group
FROM (SELECT *, unnest(tags) AS tag FROM map_elements)
JOIN (
    VALUES
        ('school_count', 'amenity', ['school', 'kindergarten']),
        ('hospital_count', 'amenity', ['hospital', 'clinic', 'doctors']),
        ('supermarket_count', 'shop', ['supermarket', 'convenience']),
        ('park_count', 'leisure', ['park', 'garden']),
        ('bus_stops_count', 'highway', ['bus_stop'])
) wanted (amenity_group, wanted_key, wanted_values)
    ON tag.k = wanted_key AND list_contains(wanted_values, tag.v)
