SELECT
    id,
    listing_id,
    stated_price,
    price_per_m2 AS recomputed_price,
    100 * (stated_price - price_per_m2) / price_per_m2 AS diff_pct
FROM priced_listings
WHERE stated_price IS NULL OR abs(round(diff_pct, 6)) > 1
