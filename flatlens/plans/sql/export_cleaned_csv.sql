SELECT
    id,
    listing_id,
    nullif(title, '') AS title,
    nullif(description, '') AS description,
    nullif(project_name, '') AS project_name,
    district_clean,
    nullif(ward, '') AS ward,
    area_m2,
    total_price,
    nullif(price_text, '') AS price_text,
    price_per_m2,
    posted_at,
    crawled_at
FROM kept_listings
