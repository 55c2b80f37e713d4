WITH medians AS (
    SELECT district_clean, median(amenity_score) AS median_score
    FROM enriched_listings
    GROUP BY district_clean
)
SELECT
    id, listing_id, district_clean, ward,
    coalesce(own.amenity_score, median_score) AS amenity_score,
    CASE
        WHEN own.amenity_score IS NOT NULL THEN 'ward'
        WHEN median_score IS NOT NULL THEN 'district_median'
        ELSE 'none'
    END AS score_source
FROM enriched_listings own
LEFT JOIN medians USING (district_clean)
