SELECT * FROM cleaning_log
UNION ALL
SELECT id, listing_id, 'price_too_high', price_per_m2, 'drop'
FROM kept_listings
WHERE price_per_m2 > 5e8
