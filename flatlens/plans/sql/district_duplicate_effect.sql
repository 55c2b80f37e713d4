WITH flagged AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY flat_id ORDER BY posted_at DESC NULLS LAST, id DESC) = 1
            AS stands_for_flat
    FROM kept_listings
    JOIN duplicate_flat_clusters USING (listing_id)
)
SELECT
    district_clean,
    count(*) AS row_count,
    count(DISTINCT listing_id) AS listing_count,
    count(*) FILTER (stands_for_flat) AS flat_count,
    median(price_per_m2) AS median_price_rows,
    median(price_per_m2) FILTER (stands_for_flat) AS median_price_flats
FROM flagged
WHERE district_clean IS NOT NULL
GROUP BY district_clean
