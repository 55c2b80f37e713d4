SELECT
    district_clean,
    count(*) AS listing_count,
    median(price_per_m2) AS median_price,
    row_number() OVER (ORDER BY round(median_price) DESC, district_clean) AS price_rank
FROM priced_listings
WHERE district_clean IS NOT NULL
GROUP BY district_clean
