SELECT
    cluster_id,
    count(id) AS listing_count,
    100 * listing_count / nullif(sum(listing_count) OVER (), 0) AS share_pct,
    median(price_per_m2) AS median_price,
    median(kept_listings.area_m2) AS median_area_m2
FROM segment_centers
LEFT JOIN assign_stored_segments USING (cluster_id)
LEFT JOIN kept_listings USING (id)
GROUP BY cluster_id
