SELECT
    *,
    CASE
        WHEN price_per_m2 < 50e6 THEN 'thap'
        WHEN price_per_m2 < 90e6 THEN 'trung_cap'
        WHEN price_per_m2 < 150e6 THEN 'trung_cao'
        WHEN price_per_m2 IS NOT NULL THEN 'cao'
    END AS price_band
FROM judged_listings
WHERE issue_type IS NULL
