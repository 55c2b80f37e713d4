SELECT
    district_clean, ward, area_m2, bedrooms, total_price, listing_id,
    count(*) AS copy_count,
    listing_count,
    row_count,
    listing_ids[1] AS first_listing_id
FROM kept_listings
JOIN possible_duplicate_groups USING (district_clean, ward, area_m2, bedrooms, total_price)
GROUP BY ALL
