SELECT
    id, listing_id, crawled_at, district_clean, ward, direction_clean, furnishing_label,
    legal_label, price_per_m2, amenity_score
FROM judged_records
LEFT JOIN ward_averages USING (district_clean, ward)
WHERE issue_type IS NULL
