WITH numbers AS (
    SELECT origin, id, list((coalesce(x, fill_value) - mean) / scale ORDER BY feature_index) AS z
    FROM numeric_inputs
    JOIN numeric_scaling USING (feature_index)
    GROUP BY origin, id
),
categories AS (
    SELECT origin, id, list(feature_index ORDER BY column_no) AS hot
    FROM category_inputs
    LEFT JOIN category_indexes USING (source_column, value)
    GROUP BY origin, id
)
SELECT
    *,
    z[1] AS z_area_m2, z[2] AS z_bedrooms, z[3] AS z_bathrooms, z[4] AS z_direction_code,
    z[5] AS z_balcony_code, z[6] AS z_furnishing_code, z[7] AS z_legal_code,
    z[8] AS z_image_count, z[9] AS z_apartment_type,
    hot[1] AS district_index, hot[2] AS direction_index, hot[3] AS project_index
FROM numbers
JOIN categories USING (origin, id)
