SELECT
    id,
    listing_id,
    price_per_m2,
    (price_per_m2 - avg(price_per_m2) OVER ())
        / nullif(stddev_samp(price_per_m2) OVER (), 0) AS z_score
FROM priced_listings
QUALIFY abs(z_score) > 3
