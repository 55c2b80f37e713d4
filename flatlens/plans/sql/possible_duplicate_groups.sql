SELECT
    district_clean, ward, area_m2, bedrooms, total_price,
    count(DISTINCT listing_id) AS listing_count,
    count(*) AS row_count,
    list(DISTINCT listing_id ORDER BY listing_id) AS listing_ids
FROM priced_listings
WHERE district_clean IS NOT NULL AND ward IS NOT NULL AND bedrooms IS NOT NULL
GROUP BY ALL
HAVING listing_count > 1
