WITH RECURSIVE links AS (
    SELECT a.listing_id, b.listing_id AS other_id
    FROM kept_listings a
    JOIN kept_listings b USING (district_clean, ward, area_m2, bedrooms, total_price)
    UNION
    SELECT a.listing_id, b.listing_id
    FROM kept_listings a
    JOIN kept_listings b USING (latitude, longitude, area_m2, bedrooms)
),
reached AS (
    SELECT listing_id, listing_id AS other_id FROM kept_listings
    UNION
    SELECT reached.listing_id, links.other_id
    FROM reached
    JOIN links ON links.listing_id = reached.other_id
)
SELECT listing_id, min(other_id) AS flat_id, count(*) AS listing_count
FROM reached
GROUP BY listing_id
