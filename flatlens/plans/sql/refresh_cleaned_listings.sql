WITH earlier AS (
    SELECT *
    FROM judged_listings
    QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY crawled_at DESC, id DESC) = 1
        AND issue_type IS NULL
)
SELECT
    listing_id,
    if(
        later.issue_type IS NULL,
        if(earlier.id IS NULL, 'added', 'replaced'),
        if(earlier.id IS NULL, 'rejected', 'removed')
    ) AS change_type,
    earlier.price_per_m2 AS old_price_per_m2,
    if(later.issue_type IS NULL, later.price_per_m2, NULL) AS new_price_per_m2,
    if(later.issue_type IS NULL, amenity_score, NULL) AS amenity_score
FROM latest_versions later
LEFT JOIN ward_averages USING (district_clean, ward)
LEFT JOIN earlier USING (listing_id)
WHERE later.origin = 'delivery'
