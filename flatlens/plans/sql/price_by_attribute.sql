WITH groups AS (
    SELECT
        unnest(['district', 'direction', 'bedrooms', 'furnishing', 'legal']) AS attribute,
        unnest([district_clean, direction_clean, NULL, furnishing_label, legal_label]) AS label,
        unnest([NULL, NULL, bedrooms, NULL, NULL]) AS bedrooms,
        price_per_m2
    FROM priced_listings
)
SELECT
    attribute,
    label,
    bedrooms,
    count(*) AS listing_count,
    avg(price_per_m2) AS mean_price,
    median(price_per_m2) AS median_price
FROM groups
WHERE label IS NOT NULL OR bedrooms IS NOT NULL
GROUP BY ALL
