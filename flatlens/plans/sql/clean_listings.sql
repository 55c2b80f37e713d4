SELECT
    id, listing_id, district_clean, ward, project_name, area_m2, bedrooms, total_price,
    price_per_m2, direction_clean, furnishing_label, legal_label,
    direction_code, balcony_code, furnishing_code, legal_code
FROM kept_listings
