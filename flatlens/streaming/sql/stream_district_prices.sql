SELECT
    district_clean,
    count(*) AS listing_count,
    avg(price_per_m2) AS mean_price,
    listing_count >= 30 AS is_ranked
FROM counted_deliveries
WHERE district_clean IS NOT NULL
GROUP BY district_clean
