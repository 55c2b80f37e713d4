SELECT
    listing_id, id, posted_at, title, district, ward, total_price,
    count(*) OVER (PARTITION BY listing_id) AS copy_count
FROM listings
QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY posted_at DESC NULLS LAST, id DESC) = 1
