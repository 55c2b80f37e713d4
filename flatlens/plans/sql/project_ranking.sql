SELECT
    project_name,
    count(*) AS listing_count,
    median(price_per_m2) AS median_price,
    row_number() OVER (ORDER BY listing_count DESC, project_name) AS count_rank
FROM kept_listings
WHERE project_name IS NOT NULL
GROUP BY project_name
