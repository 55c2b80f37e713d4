SELECT
    grouping(district_clean) = 1 AS is_total,
    district_clean,
    count(*) AS listing_count,
    count(amenity_score) AS matched_count,
    100 * matched_count / nullif(listing_count, 0) AS matched_pct
FROM enriched_listings
GROUP BY ROLLUP (district_clean)
