SELECT
    district_clean,
    count(*) FILTER (price_band = 'thap') AS thap,
    count(*) FILTER (price_band = 'trung_cap') AS trung_cap,
    count(*) FILTER (price_band = 'trung_cao') AS trung_cao,
    count(*) FILTER (price_band = 'cao') AS cao,
    count(*) AS listing_count
FROM priced_listings
WHERE district_clean IS NOT NULL
GROUP BY district_clean
