SELECT * FROM kept_listings WHERE price_per_m2 IS NOT NULL
