-- The nine numeric inputs of every stored or delivered row, one row each.
SELECT DISTINCT
    origin,
    id,
    unnest(range(9)) AS feature_index,
    unnest([
        'area_m2', 'bedrooms', 'bathrooms', 'direction_code', 'balcony_code', 'furnishing_code',
        'legal_code', 'image_count', 'apartment_type'
    ]) AS feature_name,
    unnest([
        area_m2, bedrooms, bathrooms, direction_code, balcony_code, furnishing_code,
        legal_code, image_count, apartment_type
    ]) AS x
FROM judged_rows
