SELECT id, listing_id, area_m2, total_price / 1e9 AS price_billions
FROM kept_listings
WHERE area_m2 BETWEEN 0 AND 200 AND total_price BETWEEN 0 AND 15e9
