SELECT 'dearest_district_mean' AS finding, district_clean AS label, mean_price AS value
FROM district_price_ranking WHERE price_rank = 1
UNION ALL
SELECT 'dearest_district_median', district_clean, median_price
FROM district_price_median WHERE price_rank = 1
UNION ALL
SELECT 'dearest_direction', direction_clean, median FROM price_box_by_direction WHERE price_rank = 1
UNION ALL
SELECT 'busiest_district', district_clean, listing_count
FROM listings_by_district WHERE count_rank = 1
UNION ALL
SELECT 'busiest_month', posted_month, listing_count FROM listings_by_month WHERE is_busiest
UNION ALL
SELECT 'top_' || attribute, label, share_pct FROM furnishing_legal_distribution WHERE count_rank = 1
UNION ALL
SELECT 'best_amenity_district', district_clean, mean_score
FROM amenity_by_district WHERE score_rank = 1
