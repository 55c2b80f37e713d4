SELECT
    district_clean,
    count(*) AS listing_count,
    avg(price_per_m2) AS mean_price,
    row_number() OVER (ORDER BY round(mean_price) DESC, district_clean) AS price_rank
FROM priced_listings
WHERE district_clean IS NOT NULL
GROUP BY district_clean
HAVING listing_count >= 30
