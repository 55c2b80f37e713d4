SELECT
    id, listing_id, district_clean, ward, area_m2, bedrooms, total_price, price_per_m2,
    amenity_score
FROM enriched_listings
