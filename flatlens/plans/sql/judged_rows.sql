-- Stored and recrawled rows, without NaN, decoded, and with the first rule that each breaks.
WITH raw AS (
    SELECT 'export' AS origin, * FROM listings
    UNION ALL
    SELECT 'delivery', * FROM listing_recrawls
),
numbers AS (
    SELECT
        * REPLACE (
            if(isnan(latitude), NULL, latitude) AS latitude,
            if(isnan(longitude), NULL, longitude) AS longitude,
            if(isnan(area_m2), NULL, area_m2) AS area_m2,
            if(isnan(bedrooms), NULL, bedrooms) AS bedrooms,
            if(isnan(bathrooms), NULL, bathrooms) AS bathrooms
        ),
        if(isnan(price_per_m2), NULL, price_per_m2) AS stated_price,
        if(isnan(direction), NULL, direction) AS direction_code,
        if(isnan(balcony_direction), NULL, balcony_direction) AS balcony_code,
        if(isnan(furnishing_status), NULL, furnishing_status) AS furnishing_code,
        if(isnan(legal_status), NULL, legal_status) AS legal_code,
        regexp_replace(district, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS trimmed
    FROM raw
)
SELECT
    * EXCLUDE (trimmed)
    REPLACE (CASE WHEN area_m2 > 0 THEN total_price / area_m2 END AS price_per_m2),
    CASE WHEN lower(trimmed) NOT IN ('', 'nan', 'none', 'null') THEN trimmed END AS district_clean,
    CASE trunc(direction_code)
        WHEN 1 THEN 'Đông' WHEN 2 THEN 'Tây' WHEN 3 THEN 'Nam' WHEN 4 THEN 'Bắc'
        WHEN 5 THEN 'Đông Nam' WHEN 6 THEN 'Tây Nam' WHEN 7 THEN 'Đông Bắc' WHEN 8 THEN 'Tây Bắc'
    END AS direction_clean,
    CASE trunc(furnishing_code)
        WHEN 1 THEN 'Không nội thất' WHEN 2 THEN 'Nội thất cơ bản'
        WHEN 3 THEN 'Nội thất đầy đủ' WHEN 4 THEN 'Nội thất cao cấp'
    END AS furnishing_label,
    CASE trunc(legal_code)
        WHEN 1 THEN 'Đang cập nhật' WHEN 2 THEN 'Sổ hồng lâu dài' WHEN 4 THEN 'Hợp đồng mua bán'
        WHEN 5 THEN 'Sổ hồng chung' WHEN 6 THEN 'Sổ hồng riêng'
    END AS legal_label,
    CASE
        WHEN area_m2 < 10 OR area_m2 > 500 THEN 'area_out_of_range'
        WHEN total_price < 1e8 THEN 'price_too_low'
        WHEN bedrooms > 10 THEN 'bedrooms_outlier'
    END AS issue_type
FROM numbers
