-- Every candidate of every profile with its scores, for three sets of offers.
WITH offers AS (
    SELECT 'stored' AS offer_set, * FROM priced_listings
    UNION ALL BY NAME
    SELECT 'distinct' AS offer_set, * FROM distinct_flat_offers
    UNION ALL BY NAME
    SELECT 'delivered' AS offer_set, * FROM counted_deliveries
)
SELECT
    offer_set, profile_id, name AS profile_name, preferred_cluster,
    id, listing_id, district_clean, ward, area_m2, total_price, amenity_score,
    budget_vnd / greatest(target_area_m2, 1) AS target_price,
    max(amenity_score) OVER (PARTITION BY offer_set, profile_id) AS best_amenity,
    1 - abs(price_per_m2 - target_price) / target_price AS score_price,
    1 - abs(area_m2 - target_area_m2) / greatest(target_area_m2, 1) AS score_area,
    if(best_amenity > 0, 0.2 * coalesce(amenity_score, 0) / best_amenity, 0) AS score_amenity,
    score_price + score_area + score_amenity AS score_total
FROM offers
LEFT JOIN ward_averages USING (district_clean, ward)
JOIN buyer_profiles
    ON total_price BETWEEN 0.8 * budget_vnd AND 1.2 * budget_vnd
    AND bedrooms BETWEEN target_bedrooms - 1 AND target_bedrooms + 1
WHERE NOT isnan(budget_vnd + target_area_m2)
    AND (
        coalesce(len(preferred_districts), 0) = 0
        OR list_contains(preferred_districts, district_clean)
    )
