SELECT
    id, listing_id, district_clean, area_m2, bedrooms, total_price, price_per_m2, ward, bathrooms,
    direction_code, direction_clean, balcony_code, furnishing_code, legal_code, latitude,
    longitude, project_name, apartment_type, property_type, price_band
FROM priced_listings
