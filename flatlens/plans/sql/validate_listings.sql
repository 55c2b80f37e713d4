SELECT
    id,
    listing_id,
    area_m2,
    price_per_m2,
    CASE
        WHEN coalesce(area_m2, 0) <= 0 THEN 'area'
        WHEN coalesce(price_per_m2, 0) <= 0 THEN 'price'
    END AS invalid_reason,
    CASE
        WHEN invalid_reason IS NOT NULL THEN NULL
        WHEN price_per_m2 < 50e6 THEN 'thap'
        WHEN price_per_m2 < 90e6 THEN 'trung_cap'
        WHEN price_per_m2 < 150e6 THEN 'trung_cao'
        ELSE 'cao'
    END AS price_band
FROM judged_listings
